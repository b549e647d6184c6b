WITH series AS (
    SELECT * EXCLUDE (body, document, hourly, measures), [m::DOUBLE[] FOR m IN used] AS numbers
    FROM (SELECT *, [json_extract_string(m, '$$[*]')[:length] FOR m IN measures] AS used,
                 hourly ->> '$$.time[*]' AS times,
                 if(json_exists(document, 'timezone'), document ->> 'timezone', 'UTC') AS timezone
          FROM $judged_responses WHERE status = 'ok')
), hours AS (
    SELECT *, unnest(generate_series(1, length))::INT AS i FROM series JOIN city_registry USING (city_id)
)
SELECT response_id, i - 1 AS position, load_id, name AS city_name, country, latitude, longitude, timezone,
       replace(times[i], 'T', ' ') AS observation_time,
       numbers[1][i] AS temperature_2m, numbers[2][i] AS relative_humidity_2m, numbers[3][i] AS apparent_temperature,
       numbers[4][i] AS precipitation, numbers[5][i] AS rain, numbers[6][i] AS weather_code,
       numbers[7][i] AS surface_pressure, numbers[8][i] AS wind_speed_10m, numbers[9][i] AS wind_direction_10m
FROM hours
