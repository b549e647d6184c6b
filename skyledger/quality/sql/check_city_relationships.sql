WITH facts AS (SELECT fact_weather_key, city_key, city_name, observation_time FROM $build_fact_observations)
SELECT 'dimension' AS parent, facts.* FROM facts ANTI JOIN $build_city_dimension USING (city_key)
UNION ALL
SELECT 'registry', facts.* FROM facts ANTI JOIN city_registry ON city_key = md5(lower(trim(name, ' ')))
