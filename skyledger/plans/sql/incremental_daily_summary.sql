-- The query for rebuilt sees the loaded table under the name of the landing table.
WITH loaded AS MATERIALIZED (SELECT *, 0 AS id FROM $raw_after_records),
     earlier AS $build_daily_summary,
     rebuilt AS (WITH weather_observations AS (FROM loaded) FROM $build_daily_summary)
SELECT rebuilt.*,
       CASE WHEN earlier.city_key IS NULL THEN 'new' WHEN rebuilt IS DISTINCT FROM earlier THEN 'changed' ELSE 'same' END AS change
FROM rebuilt LEFT JOIN earlier ON rebuilt.daily_summary_key = earlier.daily_summary_key
