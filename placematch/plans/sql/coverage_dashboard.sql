-- uses: tiled_places
SELECT tile, category, count(confidence) AS matched,
       count(*) FILTER (osm_id IS NULL) AS fsq_only, count(*) FILTER (fsq_id IS NULL) AS osm_only,
       count(confidence) / count(*) AS match_rate, avg(confidence) AS mean_confidence
FROM (SELECT * REPLACE (coalesce(category, '') AS category) FROM tiled_places)
GROUP BY CUBE (tile, category) HAVING count(*) > 0
