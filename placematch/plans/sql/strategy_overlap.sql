-- uses: strategy_choices
SELECT by_spatial, by_category, by_string, by_ngram, by_semantic, count(*) AS pairs,
       count(DISTINCT fsq_id) AS fsq_places
FROM strategy_choices GROUP BY ALL
