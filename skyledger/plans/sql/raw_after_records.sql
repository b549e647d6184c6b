-- The raw table, without its audit columns, after the sound loads of forecast_records.
WITH accepted AS (
    SELECT *, row_number() OVER (ORDER BY loaded_at, record_id) AS turn
    FROM $typed_records
    QUALIFY bool_and(is_valid) OVER (PARTITION BY load_id)
)
FROM $applied_writes
