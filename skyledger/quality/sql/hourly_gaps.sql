WITH present AS (
    SELECT DISTINCT city_name, date_trunc('hour', observation_time) AS this FROM $readings
), paired AS (
    SELECT *, lead(this) OVER (PARTITION BY city_name ORDER BY this) AS next FROM present
)
SELECT city_name, this + INTERVAL 1 HOUR AS gap_start, next - INTERVAL 1 HOUR AS gap_end,
       date_sub('hour', this, next) - 1 AS missing_hours
FROM paired
WHERE missing_hours > 0
