-- The inner query sees the loaded table under the name of the landing table.
WITH loaded AS MATERIALIZED (SELECT *, 0 AS id FROM $raw_after_records)
FROM (
    WITH weather_observations AS (FROM loaded)
    SELECT places.*, fact_rows, daily_rows FROM $build_city_dimension AS places JOIN $rebuild_marts USING (city_key)
)
