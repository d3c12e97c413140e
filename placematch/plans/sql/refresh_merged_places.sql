-- uses: merged_places, merged_after_fetches
SELECT poi_key, if(a.poi_key IS NULL, 'insert', 'update') AS change_kind, b.* EXCLUDE (poi_key)
FROM merged_after_fetches b LEFT JOIN merged_places a USING (poi_key)
WHERE abs(a.confidence - b.confidence) > 0.000001
   OR (a.fsq_id, a.osm_type, a.osm_id, a.name, a.address, a.category, a.phone, a.website, a.lat,
       a.lon, a.provenance) IS DISTINCT FROM
      (b.fsq_id, b.osm_type, b.osm_id, b.name, b.address, b.category, b.phone, b.website, b.lat,
       b.lon, b.provenance)
UNION ALL
SELECT poi_key, 'delete', * EXCLUDE (poi_key)
FROM merged_places ANTI JOIN merged_after_fetches USING (poi_key)
