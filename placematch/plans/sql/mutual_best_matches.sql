-- uses: supported_pairs
SELECT fsq_id, osm_type, osm_id, distance_km, score
FROM supported_pairs WHERE fsq_rank = 1 AND osm_rank = 1
