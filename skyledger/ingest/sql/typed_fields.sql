-- A relation named received, which the including statement defines, with typed fields and a list of faults.
-- Numbers go through text so that their shortest decimal form is what gets rounded.
WITH typed AS (
    SELECT received AS was, received.* REPLACE (
        try_cast(latitude::VARCHAR AS DECIMAL(8, 5)) AS latitude,
        try_cast(longitude::VARCHAR AS DECIMAL(8, 5)) AS longitude,
        if(regexp_full_match(observation_time, '\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):[0-5]\d(:[0-5]\d)?'),
           try_cast(observation_time AS TIMESTAMP), NULL) AS observation_time,
        try_cast(temperature_2m::VARCHAR AS DECIMAL(5, 2)) AS temperature_2m,
        try_cast(relative_humidity_2m::VARCHAR AS DECIMAL(5, 2)) AS relative_humidity_2m,
        try_cast(apparent_temperature::VARCHAR AS DECIMAL(5, 2)) AS apparent_temperature,
        try_cast(precipitation::VARCHAR AS DECIMAL(5, 2)) AS precipitation,
        try_cast(rain::VARCHAR AS DECIMAL(5, 2)) AS rain,
        try_cast(round(weather_code) AS INT) AS weather_code,
        try_cast(surface_pressure::VARCHAR AS DECIMAL(7, 2)) AS surface_pressure,
        try_cast(wind_speed_10m::VARCHAR AS DECIMAL(5, 2)) AS wind_speed_10m,
        try_cast(round(wind_direction_10m) AS INT) AS wind_direction_10m)
    FROM received
), judged AS (
    SELECT * EXCLUDE (was),
        [{'name': f[1], 'reason': CASE WHEN f[2] IS NULL THEN 'missing' WHEN length(f[2]) > f[3] THEN 'too_long' END}
         FOR f IN [('city_name', city_name, 100), ('country', country, 100), ('timezone', timezone, 50)]]
        || [{'name': 'observation_time',
             'reason': CASE WHEN was.observation_time IS NULL THEN 'missing' WHEN observation_time IS NULL THEN 'bad_time' END}]
        || [{'name': f[1], 'reason': CASE WHEN isnan(f[2]) IS NOT FALSE THEN 'missing' WHEN f[3] THEN 'out_of_range' END}
            FOR f IN [('latitude', was.latitude, latitude IS NULL), ('longitude', was.longitude, longitude IS NULL)]]
        || [{'name': f[1], 'reason': if(NOT isnan(f[2]) AND f[3], 'out_of_range', NULL)}
            FOR f IN [('temperature_2m', was.temperature_2m, temperature_2m IS NULL),
                      ('relative_humidity_2m', was.relative_humidity_2m, relative_humidity_2m IS NULL),
                      ('apparent_temperature', was.apparent_temperature, apparent_temperature IS NULL),
                      ('precipitation', was.precipitation, precipitation IS NULL),
                      ('rain', was.rain, rain IS NULL),
                      ('weather_code', was.weather_code, weather_code IS NULL),
                      ('surface_pressure', was.surface_pressure, surface_pressure IS NULL),
                      ('wind_speed_10m', was.wind_speed_10m, wind_speed_10m IS NULL),
                      ('wind_direction_10m', was.wind_direction_10m, wind_direction_10m IS NULL)]] AS verdicts
    FROM typed
)
SELECT * EXCLUDE (verdicts), [v FOR v IN verdicts IF v.reason IS NOT NULL] AS faults, len(faults) = 0 AS is_valid
FROM judged
