-- uses: labeled_pair_features, strategy_choices
WITH choices AS (
    SELECT is_match, unnest(['spatial', 'category', 'string', 'ngram', 'semantic']) AS strategy,
           unnest([by_spatial, by_category, by_string, by_ngram, by_semantic]) IS TRUE AS selected
    FROM labeled_pair_features LEFT JOIN strategy_choices USING (fsq_id, osm_type, osm_id)
)
SELECT strategy, count(*) FILTER (selected AND is_match) AS true_pos,
       count(*) FILTER (selected AND NOT is_match) AS false_pos,
       count(*) FILTER (NOT selected AND is_match) AS false_neg,
       true_pos / nullif(true_pos + false_pos, 0) AS match_precision,
       true_pos / nullif(true_pos + false_neg, 0) AS match_recall
FROM (SELECT unnest(['spatial', 'category', 'string', 'ngram', 'semantic']) AS strategy)
LEFT JOIN choices USING (strategy) GROUP BY strategy
