WITH sizes AS (
    SELECT (SELECT count(*) FROM $build_city_dimension) AS cities_tracked,
           (SELECT count(*) FROM $build_fact_observations) AS total_facts
), weather AS (
    SELECT avg(avg_temperature_celsius)::DOUBLE AS mean_temperature_celsius,
           coalesce(sum(total_precipitation_mm), 0)::DECIMAL(18, 2) AS total_precipitation_mm
    FROM $build_daily_summary
)
SELECT sizes.*, least(total_facts, 1000) AS hourly_observations, weather.*
FROM sizes POSITIONAL JOIN weather
