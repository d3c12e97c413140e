-- The rows of top_pois_geojson without their GeoJSON text.
-- uses: candidate_pairs_scored
SELECT row_number() OVER (
           ORDER BY round(score, 6) DESC, fsq_id, osm_id, category_score, phone_website_score,
                    o.lat, o.lon
       )::INT AS row_no,
       c.*, f.lat AS fsq_lat, f.lng AS fsq_lng, o.lat AS osm_lat, o.lon AS osm_lon,
       'fsq' AS provenance, score AS confidence
FROM candidate_pairs_scored c
JOIN fsq_features f ON f.id = fsq_id JOIN osm_features o ON o.id = osm_id
QUALIFY row_no <= 100
