SELECT selection_id, city_name, max(max_wind_speed_kmh) AS max_wind_speed_kmh
FROM $selected_days
GROUP BY ALL
