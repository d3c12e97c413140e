-- uses: compared_pairs
SELECT DISTINCT ON (fsq_id) fsq_id, osm_type, osm_id,
       1 - distance_km / 0.1 + 0.5 * category_score + 1.5 * phone_website_score
           + 2 * name_jaccard + greatest(name_cosine, 0) AS weighted_score,
       count(*) OVER (PARTITION BY fsq_id) AS candidates
FROM compared_pairs ORDER BY round(weighted_score, 4) DESC, osm_type, osm_id
