SELECT window_start, window_start + INTERVAL 24 HOURS AS window_end, count(*) AS records,
       count(*) FILTER (NOT is_valid) AS invalid_records,
       count(*) FILTER (is_valid AND temperature_2m IS NULL) AS null_temperatures,
       count(*) FILTER (is_valid AND abs(temperature_2m) > 60) AS implausible_temperatures
FROM (SELECT *, time_bucket(INTERVAL 6 HOURS, loaded_at) - to_hours(unnest([0, 6, 12, 18])) AS window_start
      FROM $typed_records)
GROUP BY window_start
