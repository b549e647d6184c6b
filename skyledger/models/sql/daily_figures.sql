-- The daily summary of a relation named hours, which the including statement defines.
SELECT md5(city_name || '_' || observation_date) AS daily_summary_key, md5(lower(city_name)) AS city_key,
       city_name, observation_date,
       min(temperature_celsius) AS min_temperature_celsius, max(temperature_celsius) AS max_temperature_celsius,
       (round(avg(temperature_celsius * 100)) / 100)::DECIMAL(5, 2) AS avg_temperature_celsius,
       (max_temperature_celsius - min_temperature_celsius)::DECIMAL(6, 2) AS thermal_amplitude_celsius,
       (round(avg(apparent_temperature_celsius * 100)) / 100)::DECIMAL(5, 2) AS avg_apparent_temperature_celsius,
       (round(avg(humidity_percentage * 100)) / 100)::DECIMAL(5, 2) AS avg_humidity_percentage,
       (round(avg(pressure_hpa * 100)) / 100)::DECIMAL(7, 2) AS avg_pressure_hpa,
       sum(precipitation_mm)::DECIMAL(18, 2) AS total_precipitation_mm,
       count(*) FILTER (precipitation_mm > 0) AS precip_hours_count,
       max(wind_speed_kmh) AS max_wind_speed_kmh,
       (round(avg(wind_speed_kmh * 100)) / 100)::DECIMAL(5, 2) AS avg_wind_speed_kmh,
       count(*) AS total_hourly_records
FROM hours
GROUP BY city_name, observation_date
