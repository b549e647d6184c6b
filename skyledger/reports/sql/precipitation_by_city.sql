SELECT selection_id, city_name, coalesce(sum(total_precipitation_mm), 0)::DECIMAL(18, 2) AS total_precipitation_mm
FROM $selected_days
GROUP BY ALL
