-- The raw table, without its audit columns, after a relation named accepted has been applied in the order of turn.
WITH writes AS (
    SELECT *, 0 AS turn FROM $current_writes
    UNION ALL BY NAME
    SELECT *, loaded_at AS ingested_at FROM accepted
), earliest AS (
    SELECT DISTINCT ON (city_name, observation_time) city_name, country, latitude, longitude, timezone, observation_time
    FROM writes ORDER BY turn
), latest AS (
    SELECT DISTINCT ON (city_name, observation_time) city_name, observation_time,
           temperature_2m, relative_humidity_2m, apparent_temperature, precipitation, rain, weather_code,
           surface_pressure, wind_speed_10m, wind_direction_10m, ingested_at
    FROM writes ORDER BY turn DESC
)
FROM earliest JOIN latest USING (city_name, observation_time)
