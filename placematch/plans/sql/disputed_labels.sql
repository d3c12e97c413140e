-- uses: labeled_pair_features, places
WITH named AS (SELECT place_key FROM places WHERE len(trigrams) > 0),
votes AS (
    SELECT fsq_id, osm_type, osm_id, count(*) FILTER (is_match) AS votes_for,
           count(*) FILTER (NOT is_match) AS votes_against
    FROM match_labels GROUP BY ALL
)
SELECT fsq_id, osm_type, osm_id,
       CASE WHEN least(votes_for, votes_against) > 0 THEN 'contradicted'
            WHEN NOT is_match AND score >= 2.5 AND name_jaccard >= 0.8 THEN 'doubtful_rejection'
            WHEN is_match AND score + name_jaccard = 0 THEN if(
                'fsq/' || fsq_id IN (FROM named) AND 'osm/' || osm_type || '/' || osm_id IN (FROM named),
                'doubtful_match', 'unverifiable_match'
            ) END AS doubt,
       is_match, votes_for, votes_against, score, name_jaccard
FROM labeled_pair_features JOIN votes USING (fsq_id, osm_type, osm_id) WHERE doubt IS NOT NULL
