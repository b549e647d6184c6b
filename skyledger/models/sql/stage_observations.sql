SELECT md5(w.city_name || '_' || observation_time) AS observation_id,
       trim(w.city_name, ' ') AS city_name, trim(country, ' ') AS country, latitude, longitude, timezone,
       observation_time, observation_time::DATE AS observation_date, hour(observation_time)::INT AS observation_hour,
       temperature_2m AS temperature_celsius, apparent_temperature AS apparent_temperature_celsius,
       relative_humidity_2m AS humidity_percentage, precipitation AS precipitation_mm, rain AS rain_mm, weather_code,
       surface_pressure AS pressure_hpa, wind_speed_10m AS wind_speed_kmh,
       wind_direction_10m AS wind_direction_degrees, ingested_at
FROM $current_writes AS w
