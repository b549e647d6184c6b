-- The haversine distance from every located city to every other.
WITH located AS (
    SELECT city_id, radians(latitude) AS north, radians(longitude) AS east
    FROM city_registry WHERE abs(latitude) <= 90 AND abs(longitude) <= 180 AND isfinite(latitude + longitude)
)
SELECT a.city_id, b.city_id AS neighbour_id,
       round(2 * 6371000 * asin(sqrt(least(1,
           sin((a.north - b.north) / 2) ^ 2 + cos(a.north) * cos(b.north) * sin((a.east - b.east) / 2) ^ 2))))::BIGINT AS distance_m
FROM located AS a JOIN located AS b ON a.city_id <> b.city_id
