-- uses: places, mutual_best_matches
SELECT coalesce(f.place_key, o.place_key) AS poi_key, f.fsq_id, o.osm_type, o.osm_id,
       coalesce(nullif(f.name, ''), nullif(o.name, '')) AS name,
       coalesce(nullif(f.address, ''), nullif(o.address, '')) AS address,
       coalesce(nullif(f.category, ''), nullif(o.category, '')) AS category,
       coalesce(f.phone, o.phone) AS phone, coalesce(f.website, o.website) AS website,
       coalesce(f.lat, o.lat) AS lat, coalesce(f.lon, o.lon) AS lon,
       CASE WHEN f.lat IS NOT NULL THEN 'fsq' WHEN o.lat IS NOT NULL THEN 'osm' END AS provenance,
       m.score AS confidence
FROM (FROM places WHERE source = 'fsq') f
LEFT JOIN mutual_best_matches m ON m.fsq_id = f.fsq_id
FULL JOIN (FROM places WHERE source = 'osm') o ON o.osm_type = m.osm_type AND o.osm_id = m.osm_id
