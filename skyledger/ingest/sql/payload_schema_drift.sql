WITH taken AS (
    FROM $judged_responses WHERE status NOT IN ('http_error', 'not_json')
), members AS (
    SELECT 'top' AS level, fetched_at, unnest(json_keys(document)) AS member,
           unnest(json_type(document, '$$.*')) AS kind
    FROM taken
    UNION ALL
    SELECT 'hourly', fetched_at, unnest(json_keys(hourly)), unnest(json_type(hourly, '$$.*'))
    FROM taken WHERE json_type(hourly) = 'OBJECT'
)
SELECT level, member,
       CASE WHEN kind = 'VARCHAR' THEN 'string' WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(kind) END AS json_type,
       count(*) AS responses, count(*) / (SELECT count(*) FROM taken) AS share,
       min(fetched_at) AS first_seen, max(fetched_at) AS last_seen,
       if(level = 'top', member IN ('timezone', 'hourly'),
          member IN ('time', 'temperature_2m', 'relative_humidity_2m', 'apparent_temperature', 'precipitation', 'rain',
                     'weather_code', 'surface_pressure', 'wind_speed_10m', 'wind_direction_10m')) AS is_used
FROM members
GROUP BY level, member, json_type
