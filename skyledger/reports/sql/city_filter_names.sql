SELECT city_name, row_number() OVER (ORDER BY city_name) AS position
FROM $build_daily_summary
GROUP BY city_name
