WITH series AS (
    FROM $readings WHERE observation_time = date_trunc('hour', observation_time)
), every_hour AS (
    SELECT city_name, unnest(generate_series(min(observation_time), max(observation_time), INTERVAL 1 HOUR)) AS t
    FROM series GROUP BY city_name
), known AS (
    SELECT city_name, observation_time AS t, celsius FROM series WHERE celsius IS NOT NULL
), framed AS (
    SELECT h.city_name, h.t, p.celsius AS earlier, n.celsius AS later,
           date_sub('hour', p.t, h.t) AS since, date_sub('hour', h.t, n.t) AS until
    FROM every_hour AS h
    ASOF LEFT JOIN known AS p ON p.city_name = h.city_name AND h.t >= p.t
    ASOF LEFT JOIN known AS n ON n.city_name = h.city_name AND h.t <= n.t
)
SELECT city_name, t AS observation_time,
       CASE WHEN since = 0 THEN earlier
            WHEN since + until <= 7 THEN (round((earlier * until + later * since) * 100 / (since + until)) / 100)::DECIMAL(5, 2)
       END AS temperature_celsius,
       CASE WHEN since = 0 THEN 'observed' WHEN since + until <= 7 THEN 'interpolated' ELSE 'missing' END AS origin
FROM framed
