WITH measured AS (
    SELECT city_name, observation_time, unnest([
        ('temperature_2m', temperature_2m, -60, 60), ('relative_humidity_2m', relative_humidity_2m, 0, 100),
        ('precipitation', precipitation, 0, NULL), ('rain', rain, 0, precipitation), ('weather_code', weather_code, 0, 99),
        ('wind_speed_10m', wind_speed_10m, 0, NULL), ('wind_direction_10m', wind_direction_10m, 0, 360)]) AS rule
    FROM $readings
)
SELECT city_name, observation_time, rule[1] AS measure, rule[2]::DECIMAL(12, 2) AS value
FROM measured
WHERE value < rule[3] OR value > rule[4]
