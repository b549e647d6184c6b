WITH stored(report, city_name, place, control) AS (
    SELECT 'daily_report', city_name, position, total_precipitation_mm FROM $daily_report
    UNION ALL SELECT 'dashboard_kpis', NULL, NULL, total_precipitation_mm FROM $dashboard_kpis
    UNION ALL SELECT 'city_filter_names', city_name, position, NULL FROM $city_filter_names
    UNION ALL SELECT 'recent_observations', city_name, position, temperature_celsius FROM $recent_observations
    UNION ALL SELECT 'temperature_series', city_name, NULL, avg_temperature_celsius FROM $temperature_series
    UNION ALL SELECT 'precipitation_by_city', city_name, NULL, total_precipitation_mm FROM $precipitation_by_city
    UNION ALL SELECT 'peak_wind_by_city', city_name, NULL, max_wind_speed_kmh FROM $peak_wind_by_city
)
SELECT report, city_name, count(*) AS report_rows, sum(place)::BIGINT AS position_sum,
       sum(control)::DECIMAL(18, 2) AS control_total
FROM stored
GROUP BY ALL
