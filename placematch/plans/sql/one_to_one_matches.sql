-- uses: supported_pairs
WITH RECURSIVE open_pairs AS (
    SELECT position, fsq_key, osm_key, false AS wins FROM supported_pairs
    UNION ALL
    SELECT position, fsq_key, osm_key,
           position = min(position) OVER (PARTITION BY fsq_key)
               AND position = min(position) OVER (PARTITION BY osm_key)
    FROM (
        SELECT * FROM open_pairs
        QUALIFY NOT bool_or(wins) OVER (PARTITION BY fsq_key)
            AND NOT bool_or(wins) OVER (PARTITION BY osm_key)
    )
)
SELECT fsq_id, osm_type, osm_id, score, fsq_rank FROM supported_pairs
WHERE position IN (SELECT position FROM open_pairs WHERE wins)
