-- The places of the feed and of the map.
-- uses: records
SELECT * FROM records WHERE fsq_id IS NOT NULL OR osm_id IS NOT NULL
