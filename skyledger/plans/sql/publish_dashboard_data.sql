WITH days AS $build_daily_summary, cards AS $dashboard_kpis, figures(panel, city_name, observation_date, value) AS (
    SELECT 'temperature', city_name, observation_date, avg_temperature_celsius FROM days
    UNION ALL SELECT 'precipitation', city_name, NULL, coalesce(sum(total_precipitation_mm), 0) FROM days GROUP BY city_name
    UNION ALL SELECT 'wind', city_name, NULL, max(max_wind_speed_kmh) FROM days GROUP BY city_name
    UNION ALL SELECT 'cities', NULL, NULL, cities_tracked FROM cards
    UNION ALL SELECT 'observations', NULL, NULL, hourly_observations FROM cards
    UNION ALL SELECT 'total_precipitation', NULL, NULL, round(total_precipitation_mm, 1) FROM cards
    UNION ALL SELECT 'mean_temperature', NULL, NULL, round(avg(avg_temperature_celsius * 10))::INT * 0.1 FROM days
)
SELECT * REPLACE (value::DECIMAL(18, 2) AS value) FROM figures
