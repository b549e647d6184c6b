SELECT *, (sum(heating) OVER this_year)::DECIMAL(18, 2) AS heating_to_date,
       (sum(cooling) OVER this_year)::DECIMAL(18, 2) AS cooling_to_date
FROM (SELECT *, greatest(18 - mean_celsius, 0)::DECIMAL(5, 2) AS heating,
             greatest(mean_celsius - 18, 0)::DECIMAL(5, 2) AS cooling
      FROM $daily_means)
WINDOW this_year AS (PARTITION BY city_name, year(observation_date) ORDER BY observation_date)
