-- The isotonic fit at a band is the greatest, over runs starting at or below it, of the least
-- match rate of such a run that reaches it.
-- uses: labeled_pair_features, place_pair_scores
WITH trained AS (
    SELECT least(floor(10 * score), 29) AS band, count(*) FILTER (is_match) AS hits, count(*) AS n
    FROM labeled_pair_features WHERE distance_km < 0.025 GROUP BY ALL
),
runs AS (
    SELECT a.band AS low, b.band AS high, sum(b.hits) OVER run / sum(b.n) OVER run AS rate
    FROM trained a JOIN trained b ON a.band <= b.band
    WINDOW run AS (PARTITION BY a.band ORDER BY b.band)
),
fitted AS (
    SELECT band, max(rate) AS rate
    FROM (SELECT band, low, min(rate) AS rate FROM trained JOIN runs ON band BETWEEN low AND high
          GROUP BY ALL)
    GROUP BY band
)
SELECT p.*, coalesce(rate, (SELECT min(rate) FROM fitted)) AS probability
FROM (
    SELECT fsq_id, osm_type, osm_id, score, least(floor(10 * score), 29)::INT AS band
    FROM place_pair_scores
) p ASOF LEFT JOIN fitted ON p.band >= fitted.band
