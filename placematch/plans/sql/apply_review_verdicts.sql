-- uses: places, labeled_pair_features, place_pair_scores, merged_places
WITH RECURSIVE claims AS (
    SELECT fsq_id, osm_type, osm_id, score,
           row_number() OVER (ORDER BY max((labeled_at, label_id)) DESC) AS position
    FROM labeled_pair_features v JOIN match_labels l USING (fsq_id, osm_type, osm_id)
    WHERE v.is_match AND l.is_match IS NOT NULL GROUP BY fsq_id, osm_type, osm_id, score
),
open_claims AS (
    SELECT *, false AS wins FROM claims
    UNION ALL
    SELECT * EXCLUDE (wins), position = min(position) OVER (PARTITION BY fsq_id)
               AND position = min(position) OVER (PARTITION BY osm_type, osm_id)
    FROM (
        SELECT * FROM open_claims
        QUALIFY NOT bool_or(wins) OVER (PARTITION BY fsq_id)
            AND NOT bool_or(wins) OVER (PARTITION BY osm_type, osm_id)
    )
),
confirmed AS (SELECT fsq_id, osm_type, osm_id, score FROM open_claims WHERE wins),
accepted AS (
    SELECT *, 'reviewer' AS basis FROM confirmed
    UNION ALL
    SELECT fsq_id, osm_type, osm_id, score, 'rule'
    FROM place_pair_scores
    ANTI JOIN (SELECT fsq_id FROM confirmed) USING (fsq_id)
    ANTI JOIN (SELECT osm_type, osm_id FROM confirmed) USING (osm_type, osm_id)
    ANTI JOIN (FROM labeled_pair_features WHERE NOT is_match) USING (fsq_id, osm_type, osm_id)
    QUALIFY fsq_rank = min(fsq_rank) OVER (PARTITION BY fsq_id)
        AND osm_rank = min(osm_rank) OVER (PARTITION BY osm_type, osm_id)
        AND category_score + phone_website_score > 0
),
reviewed AS (
    SELECT coalesce(f.place_key, o.place_key) AS poi_key, f.fsq_id, o.osm_type, o.osm_id,
           coalesce(nullif(f.name, ''), nullif(o.name, '')) AS name,
           coalesce(nullif(f.address, ''), nullif(o.address, '')) AS address,
           coalesce(nullif(f.category, ''), nullif(o.category, '')) AS category,
           coalesce(f.phone, o.phone) AS phone, coalesce(f.website, o.website) AS website,
           coalesce(f.lat, o.lat) AS lat, coalesce(f.lon, o.lon) AS lon,
           CASE WHEN f.lat IS NOT NULL THEN 'fsq' WHEN o.lat IS NOT NULL THEN 'osm' END provenance,
           m.score AS confidence, basis
    FROM (FROM places WHERE source = 'fsq') f
    LEFT JOIN accepted m ON m.fsq_id = f.fsq_id
    FULL JOIN (FROM places WHERE source = 'osm') o ON o.osm_type = m.osm_type AND o.osm_id = m.osm_id
)
SELECT r.*, m.poi_key IS NULL AS changed
FROM reviewed r LEFT JOIN merged_places m
  ON r.poi_key = m.poi_key AND (r.osm_type, r.osm_id) IS NOT DISTINCT FROM (m.osm_type, m.osm_id)
