-- Each earlier revision of a settled hour, with its lead in days and the hour's final revision.
WITH history AS (SELECT *, (observation_time::DATE - loaded_at::DATE)::INT AS lead_days FROM $revisions)
SELECT earlier.*, last AS final
FROM history AS earlier
JOIN history AS last ON last.city_name = earlier.city_name AND last.observation_time = earlier.observation_time
WHERE last.turn = last.turns AND last.lead_days <= 0 AND earlier.turn < last.turn
