-- uses: lookup_answers
SELECT poi_id, count(*) AS lookups, max(requested_at) AS last_requested_at,
       CASE WHEN poi_id IN (SELECT id FROM fsq_raw) THEN 'unpaired'
            WHEN regexp_full_match(poi_id, ' *[+-]?[0-9]+ *')
                 AND try_cast(poi_id AS BIGINT) IN (SELECT id FROM osm_raw) THEN 'unpaired'
            WHEN lower(trim(poi_id, ' ')) IN (SELECT id FROM fsq_raw) THEN 'misspelt'
            ELSE 'unknown' END AS reason
FROM lookup_requests JOIN lookup_answers USING (lookup_id)
WHERE NOT found AND poi_id IS NOT NULL GROUP BY poi_id
