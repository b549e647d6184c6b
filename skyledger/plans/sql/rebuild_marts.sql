FROM (SELECT md5(lower(city_name)) AS city_key, count(*) AS staged_rows FROM $stage_observations GROUP BY ALL)
NATURAL JOIN (SELECT city_key, count(*) AS dimension_rows FROM $build_city_dimension GROUP BY ALL)
NATURAL JOIN (SELECT city_key, count(*) AS fact_rows FROM $build_fact_observations GROUP BY ALL)
NATURAL JOIN (SELECT city_key, count(*) AS daily_rows, sum(total_hourly_records)::BIGINT AS summarized_records,
                     sum(total_precipitation_mm)::DECIMAL(18, 2) AS total_precipitation_mm
              FROM $build_daily_summary GROUP BY ALL)
