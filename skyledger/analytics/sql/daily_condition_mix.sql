WITH counted AS (
    SELECT city_name, observation_date, coalesce(label, 'Indéterminé') AS label, coalesce(place, 9) AS place,
           count(*) OVER (PARTITION BY city_name, observation_date, place) AS alike
    FROM $readings LEFT JOIN $condition_labels USING (weather_code)
)
SELECT city_name, observation_date,
       count(*) FILTER (place = 1) AS clear_hours, count(*) FILTER (place = 2) AS cloudy_hours,
       count(*) FILTER (place = 3) AS fog_hours, count(*) FILTER (place = 4) AS drizzle_hours,
       count(*) FILTER (place = 5) AS rain_hours, count(*) FILTER (place = 6) AS snow_hours,
       count(*) FILTER (place = 7) AS shower_hours, count(*) FILTER (place = 8) AS storm_hours,
       count(*) FILTER (place = 9) AS unknown_hours, first(label ORDER BY alike DESC, place) AS prevailing_label
FROM counted
GROUP BY ALL
