SELECT city_id, (row_number() OVER (PARTITION BY city_id ORDER BY distance_m, neighbour_id))::INT AS position,
       neighbour_id, distance_m
FROM $city_distances
QUALIFY position <= 5
