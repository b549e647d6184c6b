SELECT city_id, observation_time, own AS temperature_celsius, count(*)::INT AS neighbours,
       (median((theirs * 100)::INT) / 100)::DECIMAL(6, 3) AS median_celsius,
       (own - median_celsius)::DECIMAL(7, 3) AS difference_celsius
FROM $neighbour_hours
WHERE distance_m <= 200000
GROUP BY city_id, observation_time, own
HAVING neighbours >= 3 AND abs(difference_celsius) > 8
