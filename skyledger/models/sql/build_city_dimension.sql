WITH places AS (
    SELECT city_name, country, latitude, longitude, timezone, list(observation_time ORDER BY observation_time) AS times
    FROM $stage_observations
    GROUP BY ALL
)
SELECT md5(lower(city_name)) AS city_key, * EXCLUDE (times),
       list_unique(times::DATE[])::BIGINT AS total_days_tracked,
       times[1] AS first_observation_at, times[-1] AS latest_observation_at
FROM places
