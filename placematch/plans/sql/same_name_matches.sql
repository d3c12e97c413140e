-- uses: places
WITH namesakes AS (
    SELECT f.fsq_id, match_name, count(*) OVER (PARTITION BY f.fsq_id) AS osm_places,
           o.osm_type, o.osm_id,
           2 * 6371 * asin(sqrt(
               pow(sin(radians(o.lat - f.lat) / 2), 2) + cos(radians(f.lat))
               * cos(radians(o.lat)) * pow(sin(radians(o.lon - f.lon) / 2), 2)
           )) AS distance_km
    FROM places f JOIN places o USING (match_name)
    WHERE f.source = 'fsq' AND o.source = 'osm' AND match_name <> ''
)
SELECT * REPLACE (
    if(distance_km IS NULL, NULL, osm_type) AS osm_type,
    if(distance_km IS NULL, NULL, osm_id) AS osm_id
)
FROM (SELECT DISTINCT ON (fsq_id) * FROM namesakes ORDER BY round(distance_km, 6), osm_type, osm_id)
