-- Each distinct response with its document and status. DuckDB keeps the first of repeated members and tolerates
-- trailing commas, so the tests cover those cases with Python's parser instead.
WITH parsed AS (
    SELECT *, if(json_type(try_cast(body AS JSON)) = 'OBJECT', try_cast(body AS JSON), NULL) AS document,
           document -> 'hourly' AS hourly, json_array_length(hourly -> 'time')::INT AS length,
           [hourly -> 'temperature_2m', hourly -> 'relative_humidity_2m', hourly -> 'apparent_temperature',
            hourly -> 'precipitation', hourly -> 'rain', hourly -> 'weather_code', hourly -> 'surface_pressure',
            hourly -> 'wind_speed_10m', hourly -> 'wind_direction_10m'] AS measures
    FROM (SELECT DISTINCT * FROM forecast_responses)
)
SELECT *, CASE
    WHEN http_status IS NULL OR http_status >= 400 THEN 'http_error'
    WHEN document IS NULL THEN 'not_json'
    WHEN NOT json_exists(document, 'hourly') THEN 'empty'
    WHEN json_type(document, 'hourly') <> 'OBJECT' THEN 'bad_shape'
    WHEN NOT json_exists(hourly, 'time') THEN 'empty'
    WHEN json_type(hourly, 'time') <> 'ARRAY' THEN 'bad_shape'
    WHEN length = 0 THEN 'empty'
    WHEN list_min([coalesce(json_array_length(m), 0) FOR m IN measures]) < length THEN 'bad_shape'
    WHEN json_type(document, 'timezone') NOT IN ('VARCHAR', 'NULL')
      OR NOT list_has_all(['VARCHAR'], json_type(hourly, '$$.time[*]'))
      OR NOT list_has_all(['BIGINT', 'UBIGINT', 'DOUBLE', 'NULL'],
                          flatten([json_type(m, '$$[*]')[:length] FOR m IN measures])) THEN 'bad_value'
    ELSE 'ok' END AS status
FROM parsed
