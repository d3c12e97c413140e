-- uses: compared_pairs
SELECT fsq_id, osm_type, osm_id, distance_km, name_cosine
FROM compared_pairs WHERE name_cosine >= 0.7
