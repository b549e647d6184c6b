-- A band is found by counting the limits that a value has passed; null passes them all.
WITH banded AS (
    SELECT *,
           coalesce((temperature_celsius >= 0)::INT + len([b FOR b IN [10, 20, 30] IF temperature_celsius > b]), 4) AS warmth,
           coalesce((wind_speed_kmh >= 10)::INT + len([b FOR b IN [25, 45] IF wind_speed_kmh > b]), 3) AS strength
    FROM $stage_observations
)
SELECT observation_id, city_name, country, latitude, longitude, timezone, observation_time, observation_date,
       observation_hour, temperature_celsius, apparent_temperature_celsius,
       round(temperature_celsius * 1.8 + 32, 2)::DECIMAL(9, 2) AS temperature_fahrenheit,
       ['Gel', 'Froid', 'Doux', 'Chaud', 'Très Chaud'][warmth + 1] AS temperature_category,
       humidity_percentage, pressure_hpa, precipitation_mm, rain_mm,
       (precipitation_mm > 0) IS TRUE AS is_precipitating, (precipitation_mm > 5) IS TRUE AS is_heavy_precipitation,
       wind_speed_kmh, wind_direction_degrees,
       ['Calme', 'Brise', 'Venté', 'Fort Vent / Bourrasque'][strength + 1] AS wind_category,
       weather_code, coalesce(label, 'Indéterminé') AS weather_condition_label, ingested_at
FROM banded LEFT JOIN $condition_labels USING (weather_code)
