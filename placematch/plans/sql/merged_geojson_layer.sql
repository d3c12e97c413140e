-- uses: tiled_places
SELECT tile, count(*) AS features, count(confidence) AS matched,
       min(lon) AS min_lon, min(lat) AS min_lat, max(lon) AS max_lon, max(lat) AS max_lat
FROM tiled_places GROUP BY tile
