-- The plausible temperatures of each registry row.
SELECT city_id, observation_time, celsius
FROM $readings JOIN city_registry ON city_name = trim(name, ' ')
WHERE celsius IS NOT NULL
