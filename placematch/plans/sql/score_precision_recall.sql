-- uses: labeled_pair_features
SELECT cutoff, count(*) FILTER (round(score, 6) >= cutoff AND is_match) AS true_pos,
       count(*) FILTER (round(score, 6) >= cutoff AND NOT is_match) AS false_pos,
       count(*) FILTER (round(score, 6) < cutoff AND is_match) AS false_neg,
       true_pos / nullif(true_pos + false_pos, 0) AS match_precision,
       true_pos / nullif(true_pos + false_neg, 0) AS match_recall,
       2 * true_pos / nullif(2 * true_pos + false_pos + false_neg, 0) AS f1
FROM (SELECT range / 4 AS cutoff FROM range(1, 13)) LEFT JOIN labeled_pair_features ON true
GROUP BY cutoff
