WITH petals AS (
    SELECT city_name, ['N', 'NE', 'E', 'SE', 'S', 'SW', 'W', 'NW', 'N'][round(wind_direction_10m / 45)::INT + 1] AS sector,
           ['Calme', 'Brise', 'Venté', 'Fort Vent / Bourrasque'][
               1 + (wind_speed_10m >= 10)::INT + (wind_speed_10m > 25)::INT + (wind_speed_10m > 45)::INT] AS wind_category,
           count(*) AS hours
    FROM $readings
    WHERE wind_speed_10m >= 0 AND wind_direction_10m BETWEEN 0 AND 360
    GROUP BY ALL
)
SELECT *, hours / sum(hours) OVER (PARTITION BY city_name) AS share FROM petals
