WITH marked AS (
    SELECT *, (country, latitude, longitude, timezone) IS DISTINCT FROM
              lag((country, latitude, longitude, timezone)) OVER (PARTITION BY city_name ORDER BY observation_time) AS begins
    FROM $readings
), numbered AS (
    SELECT *, (sum(begins::INT) OVER (PARTITION BY city_name ORDER BY observation_time))::INT AS version FROM marked
)
SELECT city_name, version, country, latitude, longitude, timezone, min(observation_time) AS valid_from,
       lead(min(observation_time)) OVER (PARTITION BY city_name ORDER BY version) AS valid_to, count(*) AS readings
FROM numbered
GROUP BY city_name, version, country, latitude, longitude, timezone
