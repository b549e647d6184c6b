WITH series AS $listed_temperatures, pairs AS (
    SELECT city_id, neighbour_id, round(avg((own - theirs) * 100))::INT AS hundredths,
           min(observation_time) AS since, max(observation_time) AS until
    FROM $neighbour_hours
    WHERE distance_m <= 200000
    GROUP BY ALL
    HAVING count(*) >= 24
), estimates AS (
    SELECT pairs.city_id, observation_time,
           (round(avg(celsius * 100 + hundredths)) / 100)::DECIMAL(5, 2) AS temperature_celsius, count(*)::INT AS neighbours
    FROM pairs JOIN series ON series.city_id = neighbour_id AND observation_time BETWEEN since AND until
    WHERE observation_time = date_trunc('hour', observation_time)
    GROUP BY ALL
)
FROM estimates ANTI JOIN series USING (city_id, observation_time)
