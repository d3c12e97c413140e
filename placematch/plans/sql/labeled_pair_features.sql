-- uses: places
WITH verdicts AS (
    SELECT DISTINCT ON (fsq_id, osm_type, osm_id) fsq_id, osm_type, osm_id, is_match
    FROM match_labels WHERE is_match IS NOT NULL ORDER BY labeled_at DESC, label_id DESC
)
SELECT v.*,
       2 * 6371 * asin(sqrt(
           pow(sin(radians(o.lat - f.lat) / 2), 2) + cos(radians(f.lat))
           * cos(radians(o.lat)) * pow(sin(radians(o.lon - f.lon) / 2), 2)
       )) AS distance_km,
       coalesce(f.category = nullif(o.category, ''), false)::INT AS category_score,
       coalesce(f.phone = o.phone OR f.website = o.website, false)::INT AS phone_website_score,
       len(list_intersect(f.trigrams, o.trigrams))
           / greatest(list_unique(f.trigrams || o.trigrams), 1) AS name_jaccard,
       1 - least(distance_km / 0.025, 1) + category_score + phone_website_score AS score
FROM verdicts v
JOIN places f ON f.fsq_id = v.fsq_id
JOIN places o ON o.osm_type = v.osm_type AND o.osm_id = v.osm_id
