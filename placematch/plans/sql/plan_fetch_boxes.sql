-- uses: places
WITH RECURSIVE held AS (
    SELECT '' AS box_key, 0 AS depth, -180e0 AS min_lon, -90e0 AS min_lat, 180e0 AS max_lon,
           90e0 AS max_lat, lat, lon
    FROM places WHERE source = 'fsq' AND lat IS NOT NULL
    UNION ALL
    SELECT box_key || (2 * (lat >= mid_lat)::INT + (lon >= mid_lon)::INT), depth + 1,
           if(lon >= mid_lon, mid_lon, min_lon), if(lat >= mid_lat, mid_lat, min_lat),
           if(lon >= mid_lon, max_lon, mid_lon), if(lat >= mid_lat, max_lat, mid_lat), lat, lon
    FROM (
        SELECT *, (min_lon + max_lon) / 2 AS mid_lon, (min_lat + max_lat) / 2 AS mid_lat
        FROM held WHERE depth < 24 QUALIFY count(*) OVER (PARTITION BY box_key) > 50
    )
)
SELECT box_key, depth, min_lon, min_lat, max_lon, max_lat, count(*) AS places,
       count(*) > 50 AS over_limit
FROM held GROUP BY ALL HAVING count(*) <= 50 OR depth = 24
