-- The daily summary, once for every selection that picks the city.
SELECT selection_id, days.*
FROM city_selections JOIN $build_daily_summary AS days ON city_names IS NULL OR list_contains(city_names, city_name)
