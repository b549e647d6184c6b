SELECT md5(lower(city_name)) AS city_key,
       count(DISTINCT (city_name, country, latitude, longitude, timezone)) AS dimension_rows,
       count(DISTINCT city_name) AS spellings, count(DISTINCT country) AS countries,
       count(DISTINCT (latitude, longitude)) AS positions, count(DISTINCT timezone) AS timezones,
       count(*) AS staged_rows, staged_rows * (dimension_rows - 1) AS surplus_facts,
       (coalesce(sum(precipitation_mm), 0) * (dimension_rows - 1))::DECIMAL(18, 2) AS surplus_precipitation_mm
FROM $stage_observations
GROUP BY city_key
HAVING dimension_rows > 1
