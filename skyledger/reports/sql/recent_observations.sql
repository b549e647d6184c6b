WITH numbered AS (
    SELECT (row_number() OVER (ORDER BY observation_time DESC, city_name, fact_weather_key))::INT AS position, *
    FROM $build_fact_observations
)
SELECT position, position <= 100 AS in_preview, * EXCLUDE (position)
FROM numbered
WHERE position <= 1000
