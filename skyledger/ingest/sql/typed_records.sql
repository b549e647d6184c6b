-- Each distinct record, typed, with its faults.
WITH received AS (SELECT DISTINCT * FROM forecast_records)
FROM $typed_fields
