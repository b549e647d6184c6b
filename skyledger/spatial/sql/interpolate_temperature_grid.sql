WITH nodes AS (
    SELECT range::INT AS grid_latitude, unnest(range(-180, 180))::INT AS grid_longitude FROM range(-89, 90)
), reach AS (
    SELECT nodes.*, trim(name, ' ') AS city_name,
           round(2 * 6371000 * asin(sqrt(least(1, sin(radians(latitude - grid_latitude) / 2) ^ 2
               + cos(radians(latitude)) * cos(radians(grid_latitude)) * sin(radians(longitude - grid_longitude) / 2) ^ 2)))) AS metres
    FROM city_registry JOIN nodes ON grid_latitude BETWEEN latitude - 1 AND latitude + 1
    WHERE abs(latitude) <= 90 AND abs(longitude) <= 180 AND isfinite(latitude + longitude)
)
SELECT grid_latitude, grid_longitude, observation_date, count(*) AS cities,
       sum(mean_celsius / greatest(metres, 1000) ^ 2) / sum(1 / greatest(metres, 1000) ^ 2) AS temperature_celsius
FROM reach JOIN $daily_means USING (city_name)
WHERE metres <= 100000
GROUP BY ALL
