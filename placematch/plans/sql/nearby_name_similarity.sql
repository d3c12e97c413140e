-- uses: wide_pairs
SELECT fsq_id, osm_type, osm_id, name_jaccard,
       CASE WHEN f.squashed = '' OR o.squashed = '' THEN 0 ELSE
           1 - levenshtein(f.squashed, o.squashed)
               / greatest(length(f.squashed), length(o.squashed))
       END AS edit_similarity
FROM wide_pairs WHERE distance_km < 0.025
