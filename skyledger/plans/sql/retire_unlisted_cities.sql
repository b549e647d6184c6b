WITH listed AS (
    SELECT md5(lower(trim(name, ' '))) AS city_key FROM city_registry WHERE name IS NOT NULL
), keys AS (
    SELECT md5(lower(trim(city_name, ' '))) AS city_key, count(*) AS writes
    FROM weather_observations
    WHERE city_name IS NOT NULL
    GROUP BY ALL
), judged AS (
    SELECT *, EXISTS (FROM listed) AND city_key NOT IN (FROM listed) AS retired FROM keys
)
SELECT city_key, retired, if(retired, 0, writes) AS raw_rows, if(retired, writes, 0) AS archived_rows,
       if(retired, 0, coalesce(places, 0)) AS dimension_rows, if(retired, 0, coalesce(facts, 0)) AS fact_rows,
       if(retired, 0, coalesce(summaries, 0)) AS daily_rows
FROM judged
LEFT JOIN (SELECT city_key, count(*) AS places FROM $build_city_dimension GROUP BY ALL) USING (city_key)
LEFT JOIN (SELECT city_key, count(*) AS facts FROM $build_fact_observations GROUP BY ALL) USING (city_key)
LEFT JOIN (SELECT city_key, count(*) AS summaries FROM $build_daily_summary GROUP BY ALL) USING (city_key)
