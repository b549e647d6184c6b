WITH series AS $readings, days AS (
    SELECT city_name, observation_date, 'heat' AS kind, max(celsius) AS extreme FROM series GROUP BY ALL HAVING extreme > 30
    UNION ALL
    SELECT city_name, observation_date, 'frost', min(celsius) AS extreme FROM series GROUP BY ALL HAVING extreme < 0
), numbered AS (
    SELECT *, observation_date - (row_number() OVER (PARTITION BY city_name, kind ORDER BY observation_date))::INT AS run
    FROM days
)
SELECT city_name, kind, min(observation_date) AS start_date, max(observation_date) AS end_date, count(*)::INT AS days,
       first(extreme ORDER BY abs(extreme) DESC) AS extreme_celsius,
       first(observation_date ORDER BY abs(extreme) DESC, observation_date) AS extreme_date
FROM numbered
GROUP BY city_name, kind, run
HAVING count(*) >= 3
