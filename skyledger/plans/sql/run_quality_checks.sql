WITH declared AS (
    SELECT table_name, check_name, unnest(names) AS column_name
    FROM (VALUES ('staged', 'unique', ['observation_id']),
                 ('staged', 'not_null', ['observation_id', 'city_name', 'observation_time', 'temperature_celsius']),
                 ('dimension', 'unique', ['city_key']),
                 ('dimension', 'not_null', ['city_key', 'city_name']),
                 ('fact', 'unique', ['fact_weather_key']),
                 ('fact', 'not_null', ['fact_weather_key', 'city_key', 'temperature_celsius']),
                 ('fact', 'relationships', ['city_key']),
                 ('fact', 'in_range', ['temperature_celsius']),
                 ('daily', 'unique', ['daily_summary_key']),
                 ('daily', 'not_null', ['daily_summary_key', 'min_temperature_celsius', 'max_temperature_celsius'])
         ) AS checks(table_name, check_name, names)
), violations AS (
    SELECT table_name, 'unique' AS check_name, column_name FROM $check_unique_keys
    UNION ALL SELECT table_name, 'not_null', column_name FROM $check_not_null
    UNION ALL SELECT 'fact', 'relationships', 'city_key' FROM $check_city_relationships WHERE parent = 'dimension'
    UNION ALL SELECT 'fact', 'in_range', 'temperature_celsius' FROM $check_temperature_range
)
SELECT declared.*, count(violations.table_name) AS failures, failures = 0 AS passed
FROM declared NATURAL LEFT JOIN violations
GROUP BY declared.table_name, declared.check_name, declared.column_name
