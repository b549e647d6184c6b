-- Means are rounded in hundredths, where a tie is exact even as a double.
SELECT city_name, observation_date, (round(avg(celsius * 100)) / 100)::DECIMAL(5, 2) AS mean_celsius
FROM $readings
WHERE celsius IS NOT NULL
GROUP BY ALL
