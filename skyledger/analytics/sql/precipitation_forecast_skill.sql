WITH scored AS (
    SELECT DISTINCT ON (city_name, observation_time) city_name, precipitation > 0 AS expected, final.precipitation > 0 AS wet
    FROM $settled_revisions
    WHERE lead_days > 0
    ORDER BY turn DESC
)
SELECT city_name, count(*) FILTER (expected AND wet) AS hits, count(*) FILTER (wet AND NOT expected) AS misses,
       count(*) FILTER (expected AND NOT wet) AS false_alarms, count(*) - hits - misses - false_alarms AS correct_dry,
       hits / nullif(hits + misses + false_alarms, 0) AS threat_score
FROM scored
WHERE expected IS NOT NULL AND wet IS NOT NULL
GROUP BY city_name
