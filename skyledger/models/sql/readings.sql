-- The current write of each trimmed name and time, with its date and plausible temperature.
SELECT DISTINCT ON (city_name, observation_time) *,
       observation_time::DATE AS observation_date,
       if(abs(temperature_2m) <= 60, temperature_2m, NULL) AS celsius
FROM (SELECT * REPLACE (trim(city_name, ' ') AS city_name, trim(country, ' ') AS country) FROM weather_observations)
WHERE city_name IS NOT NULL AND observation_time IS NOT NULL
ORDER BY ingested_at DESC NULLS FIRST, id DESC
