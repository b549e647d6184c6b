WITH checked(table_name, row_key, city_name, cells) AS (
    SELECT 'staged', observation_id, city_name,
           to_json(struct_pack(observation_id, city_name, observation_time, temperature_celsius))
    FROM $stage_observations
    UNION ALL
    SELECT 'dimension', city_key, city_name, to_json(struct_pack(city_key, city_name)) FROM $build_city_dimension
    UNION ALL
    SELECT 'fact', fact_weather_key, city_name, to_json(struct_pack(fact_weather_key, city_key, temperature_celsius))
    FROM $build_fact_observations
    UNION ALL
    SELECT 'daily', daily_summary_key, city_name,
           to_json(struct_pack(daily_summary_key, min_temperature_celsius, max_temperature_celsius))
    FROM $build_daily_summary
)
SELECT table_name, column_name, row_key, city_name
FROM (SELECT *, unnest(json_keys(cells)) AS column_name FROM checked)
WHERE json_type(cells, column_name) = 'NULL'
