WITH clock_hours AS (
    SELECT city_name, hour(observation_time)::INT AS observation_hour, count(*) AS samples,
           (round(avg(celsius * 100)) / 100)::DECIMAL(5, 2) AS mean_celsius, list(celsius ORDER BY celsius) AS ascending
    FROM $readings
    WHERE celsius IS NOT NULL
    GROUP BY ALL
)
SELECT * EXCLUDE (ascending), ascending[(samples + 9) // 10] AS p10_celsius, ascending[(samples + 1) // 2] AS p50_celsius,
       ascending[(9 * samples + 9) // 10] AS p90_celsius
FROM clock_hours
