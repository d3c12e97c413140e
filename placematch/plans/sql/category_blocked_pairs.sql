-- uses: wide_pairs
SELECT fsq_id, osm_type, osm_id, f.category, distance_km FROM wide_pairs WHERE category_score = 1
