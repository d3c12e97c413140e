-- Which strategies select each pair under 100 metres.
-- uses: compared_pairs
SELECT fsq_id, osm_type, osm_id, distance_km < 0.025 AS by_spatial,
       category_score = 1 AS by_category,
       coalesce(f.match_name = nullif(o.match_name, ''), false) AS by_string,
       name_jaccard >= 0.5 AS by_ngram, name_cosine >= 0.7 AS by_semantic
FROM compared_pairs
