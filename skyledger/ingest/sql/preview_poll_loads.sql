WITH fetches AS (
    SELECT f.load_id, response_id,
           CASE WHEN NOT succeeded THEN 'fetch_failed'
                WHEN f.city_id NOT IN (SELECT city_id FROM city_registry) THEN 'unknown_city'
                WHEN status NOT IN ('ok', 'empty') THEN status END AS trouble
    FROM $fetch_with_retries AS f LEFT JOIN $judged_responses USING (response_id)
), received AS (
    FROM $flatten_hourly_payloads SEMI JOIN fetches USING (response_id)
)
SELECT load_id, count(is_valid) AS records, count(*) FILTER (NOT is_valid) AS invalid_records,
       coalesce(min(trouble), if(invalid_records > 0, 'invalid_record', NULL)) AS reason
FROM fetches LEFT JOIN $typed_fields USING (load_id, response_id)
GROUP BY load_id
