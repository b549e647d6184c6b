-- For each city and nearest neighbour, the times at which both have a temperature.
WITH series AS $listed_temperatures
SELECT links.*, a.observation_time, a.celsius AS own, b.celsius AS theirs
FROM $nearest_cities AS links
JOIN series AS a ON a.city_id = links.city_id
JOIN series AS b ON b.city_id = links.neighbour_id AND b.observation_time = a.observation_time
