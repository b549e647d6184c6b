WITH wet AS (
    SELECT *, lag(observation_time) OVER (PARTITION BY city_name ORDER BY observation_time) AS previous
    FROM $readings WHERE precipitation > 0
), numbered AS (
    SELECT *, count(*) FILTER (observation_time > previous + INTERVAL 1 HOUR)
              OVER (PARTITION BY city_name ORDER BY observation_time) AS spell
    FROM wet
)
SELECT city_name, min(observation_time) AS spell_start, max(observation_time) AS spell_end, count(*) AS wet_hours,
       count(*) FILTER (precipitation > 5) AS heavy_hours, sum(precipitation)::DECIMAL(18, 2) AS total_mm,
       max(precipitation) AS peak_mm,
       date_sub('hour', first(previous ORDER BY observation_time), spell_start) AS hours_since_previous
FROM numbered
GROUP BY city_name, spell
