-- uses: merged_places
WITH placed AS (
    SELECT zoom, category, confidence, pow(2, zoom) AS n,
           asinh(tan(radians(least(greatest(lat, -85.0511), 85.0511)))) AS northing,
           least(greatest(floor(n * (lon + 180) / 360), 0), n - 1)::INT AS tile_x,
           least(greatest(floor(n * (1 - northing / pi()) / 2), 0), n - 1)::INT AS tile_y
    FROM (SELECT *, unnest([4, 8, 12, 16]) AS zoom FROM merged_places WHERE lat IS NOT NULL)
)
SELECT zoom, tile_x, tile_y, count(*) AS places, count(confidence) AS matched,
       first(category ORDER BY votes DESC, category) AS top_category
FROM (
    SELECT *, count(category) OVER (PARTITION BY zoom, tile_x, tile_y, category) AS votes
    FROM placed
) GROUP BY ALL
