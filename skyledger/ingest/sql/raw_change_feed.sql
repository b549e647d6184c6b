WITH compared AS (
    SELECT city_name, observation_time, o.id IS NULL AS is_new,
           concat_ws(',',
               if(n.apparent_temperature IS DISTINCT FROM o.apparent_temperature, 'apparent_temperature', NULL),
               if(n.precipitation IS DISTINCT FROM o.precipitation, 'precipitation', NULL),
               if(n.rain IS DISTINCT FROM o.rain, 'rain', NULL),
               if(n.relative_humidity_2m IS DISTINCT FROM o.relative_humidity_2m, 'relative_humidity_2m', NULL),
               if(n.surface_pressure IS DISTINCT FROM o.surface_pressure, 'surface_pressure', NULL),
               if(n.temperature_2m IS DISTINCT FROM o.temperature_2m, 'temperature_2m', NULL),
               if(n.weather_code IS DISTINCT FROM o.weather_code, 'weather_code', NULL),
               if(n.wind_direction_10m IS DISTINCT FROM o.wind_direction_10m, 'wind_direction_10m', NULL),
               if(n.wind_speed_10m IS DISTINCT FROM o.wind_speed_10m, 'wind_speed_10m', NULL)) AS differing,
           o.temperature_2m AS old_temperature, n.temperature_2m AS new_temperature,
           o.ingested_at AS old_ingested_at, n.ingested_at AS new_ingested_at
    FROM $raw_after_records AS n LEFT JOIN $current_writes AS o USING (city_name, observation_time)
)
SELECT city_name, observation_time, if(is_new, 'insert', 'update') AS change,
       if(is_new, NULL, differing) AS changed_measures,
       old_temperature, new_temperature, old_ingested_at, new_ingested_at
FROM compared
WHERE is_new OR differing <> ''
