WITH history AS $revisions
SELECT city_name, a.country, a.latitude, a.longitude, a.timezone, observation_time,
       z.temperature_2m, z.relative_humidity_2m, z.apparent_temperature, z.precipitation, z.rain, z.weather_code,
       z.surface_pressure, z.wind_speed_10m, z.wind_direction_10m,
       z.loaded_at AS ingested_at, a.loaded_at AS first_loaded_at, z.turns AS revisions
FROM history AS a JOIN history AS z USING (city_name, observation_time)
WHERE a.turn = 1 AND z.turn = z.turns
