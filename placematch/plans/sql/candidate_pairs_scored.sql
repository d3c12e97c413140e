-- uses: candidate_pairs, fsq_features, osm_features
SELECT c.*, coalesce(f.category_canon = o.category_canon, false)::INT AS category_score,
       coalesce(f.phone_norm = o.phone_norm OR f.website_norm = o.website_norm, false)::INT
           AS phone_website_score,
       1 - distance_km / 0.025 + category_score + phone_website_score AS score
FROM candidate_pairs c JOIN fsq_features f ON f.id = fsq_id JOIN osm_features o ON o.id = osm_id
