WITH marked AS (
    SELECT *, (lag(temperature_2m) OVER series = temperature_2m
               AND lag(observation_time) OVER series = observation_time - INTERVAL 1 HOUR) IS NOT TRUE AS begins
    FROM $readings
    WINDOW series AS (PARTITION BY city_name ORDER BY observation_time)
)
SELECT city_name, min(observation_time) AS run_start, max(observation_time) AS run_end, count(*) AS hours,
       min(temperature_2m) AS temperature_celsius
FROM (SELECT *, sum(begins::INT) OVER (PARTITION BY city_name ORDER BY observation_time) AS run FROM marked)
GROUP BY city_name, run
HAVING count(*) >= 6
