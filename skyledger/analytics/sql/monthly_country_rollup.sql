SELECT ['country_month', 'country', 'month', 'total'][grouping(country, month_start) + 1] AS level, country, month_start,
       count(DISTINCT city_name) AS cities, count(*) AS readings, count(*) FILTER (precipitation > 0) AS wet_hours,
       (round(avg(celsius * 100)) / 100)::DECIMAL(5, 2) AS avg_temperature_celsius,
       sum(precipitation)::DECIMAL(18, 2) AS total_precipitation_mm, max(wind_speed_10m) AS max_wind_speed_kmh
FROM (SELECT *, date_trunc('month', observation_date)::DATE AS month_start FROM $readings)
GROUP BY CUBE (country, month_start)
HAVING count(*) > 0
