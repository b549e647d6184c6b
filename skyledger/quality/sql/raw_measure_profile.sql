SELECT trim(country, ' ') AS country, measure, count(*) AS raw_rows, count(*) FILTER (value IS NULL) AS null_values,
       count(DISTINCT value) AS distinct_values, min(value) AS min_value, max(value) AS max_value,
       (round(avg(value * 100)) / 100)::DECIMAL(12, 2) AS mean_value, stddev_samp(value) AS std_dev
FROM $raw_values
GROUP BY ALL
