WITH RECURSIVE links AS (
    FROM $city_distances WHERE distance_m <= 1000
), reached(city_id, other) AS (
    SELECT city_id, city_id FROM city_registry
    UNION
    SELECT reached.city_id, neighbour_id FROM reached JOIN links ON links.city_id = reached.other
)
SELECT city_id, min(other) AS cluster_id, count(*) AS cluster_size FROM reached GROUP BY ALL
