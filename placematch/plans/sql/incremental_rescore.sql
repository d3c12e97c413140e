-- uses: place_pair_scores, pairs_after_fetches
SELECT fsq_id, osm_type, osm_id,
       CASE WHEN a.score IS NULL THEN 'added' WHEN b.score IS NULL THEN 'removed'
            ELSE 'rescored' END AS change_kind,
       a.score AS old_score, b.score AS new_score
FROM place_pair_scores a FULL JOIN pairs_after_fetches b USING (fsq_id, osm_type, osm_id)
WHERE coalesce(abs(a.score - b.score) > 0.000001, true)
