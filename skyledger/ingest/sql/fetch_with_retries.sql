WITH answers AS (
    SELECT DISTINCT ON (load_id, city_id, attempt) * FROM $judged_responses ORDER BY response_id
), accepted AS (
    SELECT DISTINCT ON (load_id, city_id) * FROM answers
    WHERE attempt BETWEEN 1 AND 3 AND status NOT IN ('http_error', 'not_json')
    ORDER BY attempt
)
SELECT load_id, city_id, name AS city_name, attempt IS NOT NULL AS succeeded, coalesce(attempt, 3) AS attempts,
       [0, 2, 6][attempts] AS waited_seconds, response_id, body,
       bool_or(attempt IS NULL) OVER (PARTITION BY load_id) AS load_aborted
FROM (SELECT DISTINCT load_id, city_id FROM answers)
LEFT JOIN accepted USING (load_id, city_id)
LEFT JOIN city_registry USING (city_id)
