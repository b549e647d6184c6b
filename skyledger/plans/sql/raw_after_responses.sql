-- The raw table, without its audit columns, after the sound loads of forecast_responses.
WITH fetches AS (
    SELECT f.load_id, f.city_id, response_id, max(fetched_at) OVER same_load AS loaded_at
    FROM $fetch_with_retries AS f
    LEFT JOIN $judged_responses USING (response_id)
    LEFT JOIN city_registry AS listed ON listed.city_id = f.city_id
    WINDOW same_load AS (PARTITION BY f.load_id)
    QUALIFY bool_and(succeeded AND listed.city_id IS NOT NULL AND status IN ('ok', 'empty')) OVER same_load
), received AS (
    FROM $flatten_hourly_payloads JOIN fetches USING (load_id, response_id)
), accepted AS (
    SELECT *, row_number() OVER (ORDER BY loaded_at, load_id, city_id, position) AS turn
    FROM $typed_fields
    QUALIFY bool_and(is_valid) OVER (PARTITION BY load_id)
)
FROM $applied_writes
