WITH loads AS (
    SELECT load_id, time_bucket(INTERVAL 6 HOUR, min(fetched_at)) AS run_start, bool_and(reason IS NULL) AS accepted
    FROM forecast_responses JOIN $preview_poll_loads USING (load_id)
    GROUP BY load_id
), polled AS (
    SELECT run_start, city_id, bool_or(accepted) AS accepted, sum(received) FILTER (accepted)::BIGINT AS received
    FROM $fetch_with_retries
    JOIN loads USING (load_id)
    LEFT JOIN (SELECT response_id, count(*) AS received FROM $flatten_hourly_payloads GROUP BY ALL) USING (response_id)
    GROUP BY run_start, city_id
), due AS (
    SELECT city_id,
           unnest((SELECT generate_series(min(run_start), max(run_start), INTERVAL 6 HOUR) FROM loads)) AS run_start
    FROM city_registry
), judged AS (
    SELECT run_start, city_id, coalesce(received, 0) AS records,
           CASE WHEN received > 0 THEN 'loaded' WHEN accepted THEN 'empty' WHEN NOT accepted THEN 'rejected'
                ELSE 'not_polled' END AS outcome,
           count(received) OVER (PARTITION BY city_id ORDER BY run_start) AS times_loaded
    FROM due LEFT JOIN polled USING (run_start, city_id)
)
SELECT run_start, city_id, outcome, records,
       count(*) FILTER (outcome != 'loaded') OVER (PARTITION BY city_id, times_loaded ORDER BY run_start) AS missed_runs,
       bool_or(outcome = 'rejected') OVER (PARTITION BY run_start)
           OR run_start NOT IN (SELECT run_start FROM loads WHERE accepted) AS run_failed
FROM judged
