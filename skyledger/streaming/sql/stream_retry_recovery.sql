WITH attempts AS $requests
SELECT DISTINCT ON (f.response_id) f.response_id, f.city_id, f.http_status, f.fetched_at AS failed_at,
       s.response_id AS recovery_id, s.fetched_at AS recovered_at
FROM attempts AS f
LEFT JOIN (FROM attempts WHERE NOT failed) AS s
  ON s.city_id = f.city_id AND s.fetched_at > f.fetched_at AND s.fetched_at <= f.fetched_at + INTERVAL 5 MINUTES
WHERE f.failed
ORDER BY s.fetched_at, s.response_id
