WITH hours AS (
    SELECT DISTINCT ON (city_name, date_trunc('hour', observation_time))
           city_name, observation_date, celsius AS temperature_celsius,
           apparent_temperature AS apparent_temperature_celsius, surface_pressure AS pressure_hpa,
           if(relative_humidity_2m BETWEEN 0 AND 100, relative_humidity_2m, NULL) AS humidity_percentage,
           if(precipitation >= 0, precipitation, NULL) AS precipitation_mm,
           if(wind_speed_10m >= 0, wind_speed_10m, NULL) AS wind_speed_kmh
    FROM $readings
    ORDER BY observation_time
)
FROM $daily_figures
