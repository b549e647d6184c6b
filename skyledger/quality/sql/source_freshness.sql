WITH newest AS (
    SELECT city_id, name, max(ingested_at) AS last_ingested_at, max(observation_time) AS latest_observation_at
    FROM city_registry LEFT JOIN weather_observations ON lower(trim(name, ' ')) = lower(trim(city_name, ' '))
    GROUP BY ALL
), behind AS (
    SELECT *, date_sub('hour', last_ingested_at, (SELECT max(ingested_at) FROM weather_observations)) // 6 AS missed_runs
    FROM newest
)
SELECT *, CASE WHEN missed_runs = 0 THEN 'fresh' WHEN missed_runs > 0 THEN 'stale' ELSE 'never' END AS status
FROM behind
