WITH spaced AS (
    SELECT *, gap_start::DATE - lag(gap_end::DATE) OVER (PARTITION BY city_name ORDER BY gap_start) AS days_apart
    FROM $hourly_gaps
), numbered AS (
    SELECT *, count(*) FILTER (days_apart > 1) OVER (PARTITION BY city_name ORDER BY gap_start) AS request FROM spaced
)
SELECT city_id, latitude, longitude, min(gap_start)::DATE AS start_date, max(gap_end)::DATE AS end_date,
       sum(missing_hours)::BIGINT AS missing_hours
FROM numbered JOIN city_registry ON trim(name, ' ') = city_name
GROUP BY city_id, latitude, longitude, request
