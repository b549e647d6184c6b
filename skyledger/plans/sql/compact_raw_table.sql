SELECT w.observation_time::DATE AS observation_date, count(kept.id) AS kept_rows, count(*) - kept_rows AS superseded_rows,
       count(DISTINCT w.city_name) AS cities, sum(kept.temperature_2m)::DECIMAL(18, 2) AS temperature_sum
FROM weather_observations AS w LEFT JOIN $current_writes AS kept ON kept.id = w.id
WHERE w.city_name IS NOT NULL AND w.observation_time IS NOT NULL
GROUP BY observation_date
