SELECT city_id, neighbour_id, count(own) AS shared_hours,
       (round(avg((own - theirs) * 100)) / 100)::DECIMAL(6, 2) AS mean_difference_celsius,
       if(shared_hours >= 24 AND min(own) < max(own) AND min(theirs) < max(theirs), corr(own, theirs), NULL) AS correlation
FROM $nearest_cities LEFT JOIN $neighbour_hours USING (city_id, neighbour_id)
GROUP BY city_id, neighbour_id
