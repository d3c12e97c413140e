-- The rows of lookup_pois without their GeoJSON text.
-- uses: places, place_pair_scores
WITH hits AS (
    SELECT lookup_id, p.* FROM lookup_requests JOIN place_pair_scores p ON fsq_id = poi_id
    UNION ALL
    SELECT lookup_id, p.* FROM lookup_requests JOIN place_pair_scores p
      ON osm_id = try_cast(poi_id AS BIGINT) AND regexp_full_match(poi_id, ' *[+-]?[0-9]+ *')
),
best AS (
    SELECT DISTINCT ON (lookup_id) * FROM hits
    ORDER BY round(score, 6) DESC, fsq_id, osm_type, osm_id
)
SELECT lookup_id, score IS NOT NULL AS found, fsq_id, best.osm_type, best.osm_id, lat, lon,
       source AS provenance, score AS confidence
FROM lookup_requests LEFT JOIN best USING (lookup_id) LEFT JOIN places USING (fsq_id)
