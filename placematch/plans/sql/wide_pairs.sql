-- Feed and map places under 100 metres apart, with their evidence.
-- uses: places, distances
SELECT f, o, f.fsq_id, o.osm_type, o.osm_id, distance_km,
       coalesce(f.category = nullif(o.category, ''), false)::INT AS category_score,
       coalesce(f.phone = o.phone OR f.website = o.website, false)::INT AS phone_website_score,
       len(list_intersect(f.trigrams, o.trigrams))
           / greatest(list_unique(f.trigrams || o.trigrams), 1) AS name_jaccard
FROM distances JOIN places f ON f.place_key = key_a JOIN places o ON o.place_key = key_b
WHERE f.source = 'fsq' AND o.source = 'osm' AND distance_km < 0.1
