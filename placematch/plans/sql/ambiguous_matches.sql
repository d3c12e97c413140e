-- uses: supported_pairs
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY fsq_id ORDER BY position) AS choice,
           count(*) OVER (PARTITION BY fsq_id) AS candidates
    FROM supported_pairs
)
SELECT fsq_id, a.candidates,
       a.osm_type AS best_osm_type, a.osm_id AS best_osm_id, a.score AS best_score,
       b.osm_type AS second_osm_type, b.osm_id AS second_osm_id, b.score AS second_score
FROM ranked a JOIN ranked b USING (fsq_id)
WHERE a.choice = 1 AND b.choice = 2 AND round(a.score - b.score, 6) < 0.25
