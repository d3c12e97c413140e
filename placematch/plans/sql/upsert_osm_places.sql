-- uses: response_entries
WITH latest AS (
    SELECT DISTINCT ON (type, id) * FROM response_entries
    ORDER BY fetched_at DESC, response_id DESC, entry_no DESC
)
SELECT id, type, lat, lon, name, amenity, address, tags, fetched_at FROM latest WHERE NOT closed
UNION ALL
SELECT DISTINCT * REPLACE (if(isnan(lat), NULL, lat) AS lat, if(isnan(lon), NULL, lon) AS lon),
       NULL
FROM osm_raw ANTI JOIN latest USING (type, id)
