SELECT city_name, observation_time, count(*) OVER period AS readings_24h,
       min(celsius) OVER period AS min_temperature_24h, max(celsius) OVER period AS max_temperature_24h,
       (round(avg(celsius * 100) OVER period) / 100)::DECIMAL(5, 2) AS avg_temperature_24h,
       (sum(precipitation) OVER period)::DECIMAL(18, 2) AS precipitation_24h,
       (surface_pressure - max(surface_pressure) OVER earlier)::DECIMAL(8, 2) AS pressure_change_3h
FROM $readings
WINDOW period AS (PARTITION BY city_name ORDER BY epoch_us(observation_time) RANGE 86399999999 PRECEDING),
       earlier AS (PARTITION BY city_name ORDER BY observation_time
                   RANGE BETWEEN INTERVAL 3 HOURS PRECEDING AND INTERVAL 3 HOURS PRECEDING)
