-- The current write of each exact name and time.
SELECT DISTINCT ON (city_name, observation_time) *
FROM weather_observations
WHERE city_name IS NOT NULL AND observation_time IS NOT NULL
ORDER BY ingested_at DESC NULLS FIRST, id DESC
