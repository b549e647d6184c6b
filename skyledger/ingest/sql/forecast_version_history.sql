WITH packed AS (
    SELECT *, struct_pack(temperature_2m, relative_humidity_2m, apparent_temperature, precipitation, rain, weather_code,
                          surface_pressure, wind_speed_10m, wind_direction_10m) AS measures
    FROM $revisions
), beginnings AS (
    FROM packed
    QUALIFY measures IS DISTINCT FROM lag(measures) OVER (PARTITION BY city_name, observation_time ORDER BY turn)
)
SELECT city_name, observation_time, (row_number() OVER in_order)::INT AS version, loaded_at AS valid_from,
       lead(loaded_at) OVER in_order AS valid_to, coalesce(lead(turn) OVER in_order, turns + 1) - turn AS revisions,
       measures.*
FROM beginnings
WINDOW in_order AS (PARTITION BY city_name, observation_time ORDER BY turn)
