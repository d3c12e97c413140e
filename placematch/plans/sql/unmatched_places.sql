-- uses: places, place_pair_scores
WITH ends AS (
    SELECT unnest(['fsq/' || fsq_id, 'osm/' || osm_type || '/' || osm_id]) AS place_key, score,
           category_score + phone_website_score > 0 AS supported,
           supported AND fsq_rank = 1 AND osm_rank = 1 AS is_match
    FROM place_pair_scores
)
SELECT place_key,
       CASE WHEN lat IS NULL THEN 'no_coordinates' WHEN count(score) = 0 THEN 'nothing_near'
            WHEN NOT bool_or(supported) THEN 'no_agreement' ELSE 'outranked' END AS reason,
       count(score) AS candidates, max(score) AS best_score
FROM places LEFT JOIN ends USING (place_key)
GROUP BY place_key, lat HAVING bool_or(is_match) IS NOT TRUE
