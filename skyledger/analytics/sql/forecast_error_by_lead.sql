WITH errors AS (
    SELECT lead_days, unnest(['temperature_2m', 'precipitation', 'wind_speed_10m']) AS measure,
           unnest([if(abs(temperature_2m) <= 60 AND abs(final.temperature_2m) <= 60, temperature_2m - final.temperature_2m, NULL),
                   precipitation - final.precipitation, wind_speed_10m - final.wind_speed_10m]) AS miss
    FROM $settled_revisions
)
SELECT measure, lead_days, count(*) AS pairs, avg(miss)::DOUBLE AS bias, avg(abs(miss))::DOUBLE AS mae,
       sqrt(avg(miss * miss)) AS rmse
FROM errors
WHERE miss IS NOT NULL
GROUP BY ALL
