-- The entities of a full rebuild after all fetches.
-- uses: upsert_fsq_places, upsert_osm_places
WITH fsq_raw AS (SELECT * EXCLUDE (fetched_at, outcome) FROM upsert_fsq_places),
osm_raw AS (SELECT * EXCLUDE (fetched_at) FROM upsert_osm_places)
SELECT * FROM ({{multi_source_entities}})
