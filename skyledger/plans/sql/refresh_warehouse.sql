-- The inner query sees the loaded table under the name of the landing table.
WITH loaded AS MATERIALIZED (SELECT *, 0 AS id FROM $raw_after_responses)
FROM (
    WITH weather_observations AS (FROM loaded)
    SELECT *, (SELECT count(*)::INT FROM $run_quality_checks WHERE NOT passed) AS failed_checks
    FROM $build_daily_summary
)
