SELECT *, count(*) AS occurrences
FROM (SELECT 'staged' AS table_name, 'observation_id' AS column_name, observation_id AS key_value FROM $stage_observations
      UNION ALL SELECT 'dimension', 'city_key', city_key FROM $build_city_dimension
      UNION ALL SELECT 'fact', 'fact_weather_key', fact_weather_key FROM $build_fact_observations
      UNION ALL SELECT 'daily', 'daily_summary_key', daily_summary_key FROM $build_daily_summary)
WHERE key_value IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
