SELECT selection_id, city_name, observation_date, avg_temperature_celsius
FROM $selected_days
