-- The scored pairs that agree in category or contact, numbered in rank order.
-- uses: place_pair_scores
SELECT *, 'fsq/' || fsq_id AS fsq_key, 'osm/' || osm_type || '/' || osm_id AS osm_key,
       row_number() OVER (ORDER BY round(score, 6) DESC, fsq_id, osm_type, osm_id) AS position
FROM place_pair_scores WHERE category_score + phone_website_score > 0
