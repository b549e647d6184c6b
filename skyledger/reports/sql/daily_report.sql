SELECT row_number() OVER (ORDER BY observation_date DESC, city_name) AS position, *
FROM $build_daily_summary
