WITH scores AS (
    SELECT country, observation_date, city_name, unnest(['warmest', 'coldest', 'wettest', 'windiest']) AS metric,
           unnest([max(celsius), min(celsius), sum(precipitation), max(wind_speed_10m)])::DECIMAL(18, 2) AS value
    FROM $readings
    GROUP BY country, observation_date, city_name
)
SELECT country, observation_date, metric,
       (row_number() OVER (PARTITION BY country, observation_date, metric
                           ORDER BY if(metric = 'coldest', value, NULL), value DESC, city_name))::INT AS position,
       city_name, value
FROM scores
WHERE value IS NOT NULL
QUALIFY position <= 3
