WITH spaced AS (
    SELECT *, fetched_at - lag(fetched_at) OVER (PARTITION BY city_id ORDER BY fetched_at) AS pause
    FROM $requests WHERE failed
), numbered AS (
    SELECT *, count(*) FILTER (pause > INTERVAL 10 MINUTES) OVER (PARTITION BY city_id ORDER BY fetched_at) AS outage
    FROM spaced
)
SELECT city_id, min(fetched_at) AS first_failure_at, max(fetched_at) AS last_failure_at, count(*) AS failures,
       count(*) - count(http_status) AS timeouts, count(DISTINCT load_id) AS loads
FROM numbered
GROUP BY city_id, outage
