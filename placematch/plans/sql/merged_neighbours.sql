-- Every ordered pair of merged places under 250 metres apart, each place with itself included.
-- uses: merged_places, distances
WITH located AS (
    SELECT poi_key, category, lat, lon,
           if(provenance = 'fsq', poi_key, 'osm/' || osm_type || '/' || osm_id) AS point_key
    FROM merged_places WHERE lat IS NOT NULL
)
SELECT a.poi_key, a.category, a.lat, a.lon, b.poi_key AS other_key, b.category AS other_category,
       distance_km
FROM distances JOIN located a ON a.point_key = key_a JOIN located b ON b.point_key = key_b
WHERE distance_km < 0.25
