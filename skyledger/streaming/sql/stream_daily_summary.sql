WITH hours AS (
    SELECT trim(city_name, ' ') AS city_name, observation_time::DATE AS observation_date,
           temperature_2m AS temperature_celsius, apparent_temperature AS apparent_temperature_celsius,
           relative_humidity_2m AS humidity_percentage, surface_pressure AS pressure_hpa,
           precipitation AS precipitation_mm, wind_speed_10m AS wind_speed_kmh
    FROM $revisions
    WHERE turn = turns
)
FROM $daily_figures
