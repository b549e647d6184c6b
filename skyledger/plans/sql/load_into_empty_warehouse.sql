WITH judged AS (
    SELECT *, bool_and(is_valid) OVER (PARTITION BY load_id) AS is_loaded FROM $typed_records
), ordered AS (
    SELECT *, row_number() OVER (PARTITION BY is_loaded, city_name, observation_time ORDER BY loaded_at, record_id) AS turn
    FROM judged
)
SELECT load_id, if(is_loaded, 'loaded', 'rejected') AS status, count(*) AS records,
       count(*) FILTER (NOT is_valid) AS invalid_records, count(*) FILTER (is_loaded) AS loaded_records,
       count(*) FILTER (is_loaded AND turn = 1) AS inserted, count(*) FILTER (is_loaded AND turn > 1) AS updated
FROM ordered
GROUP BY ALL
