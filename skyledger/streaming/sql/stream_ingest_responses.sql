WITH received AS (
    SELECT hours.*, fetched_at AS loaded_at
    FROM $flatten_hourly_payloads AS hours
    JOIN (SELECT DISTINCT response_id, fetched_at FROM forecast_responses) USING (response_id)
), accepted AS (
    SELECT *, row_number() OVER (ORDER BY loaded_at, response_id, position) AS turn
    FROM $typed_fields
    QUALIFY bool_and(is_valid) OVER (PARTITION BY response_id)
)
FROM $applied_writes
