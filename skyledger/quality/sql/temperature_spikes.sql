WITH series AS $readings
SELECT r.city_name, r.observation_time, r.celsius AS temperature_celsius, p.celsius AS previous_celsius,
       n.celsius AS next_celsius,
       (r.celsius - if(abs(r.celsius - p.celsius) < abs(r.celsius - n.celsius), p.celsius, n.celsius))::DECIMAL(6, 2) AS jump_celsius
FROM series AS r
JOIN series AS p ON p.city_name = r.city_name AND p.observation_time = r.observation_time - INTERVAL 1 HOUR
JOIN series AS n ON n.city_name = r.city_name AND n.observation_time = r.observation_time + INTERVAL 1 HOUR
WHERE (r.celsius > p.celsius + 10 AND r.celsius > n.celsius + 10) OR (r.celsius < p.celsius - 10 AND r.celsius < n.celsius - 10)
