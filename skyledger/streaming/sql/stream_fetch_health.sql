SELECT time_bucket(INTERVAL 6 HOURS, fetched_at) AS window_start, coalesce(trim(country, ' '), 'unknown') AS country,
       count(*) AS requests, count(*) FILTER (failed) AS failures, count(*) - count(http_status) AS timeouts,
       count(*) FILTER (attempt > 1) AS retries, avg(elapsed_ms) AS mean_elapsed_ms, max(elapsed_ms) AS max_elapsed_ms
FROM $requests LEFT JOIN city_registry USING (city_id)
GROUP BY ALL
