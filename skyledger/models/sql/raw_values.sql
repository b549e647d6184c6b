-- Every write of the landing table, once per measure.
FROM (SELECT city_name, country, raw_payload,
             COLUMNS(['temperature_2m', 'relative_humidity_2m', 'apparent_temperature', 'precipitation', 'rain',
                      'weather_code', 'surface_pressure', 'wind_speed_10m', 'wind_direction_10m'])::DECIMAL(12, 2)
      FROM weather_observations)
UNPIVOT INCLUDE NULLS (value FOR measure IN (COLUMNS(* EXCLUDE (city_name, country, raw_payload))))
