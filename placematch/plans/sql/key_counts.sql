-- How many places of each source hold each name, trigram, category, phone and website.
-- uses: places
SELECT key_kind, key_value, count(fsq_id) AS fsq_places, count(osm_id) AS osm_places
FROM (
    SELECT fsq_id, osm_id, unnest(['name', 'category', 'phone', 'website']) AS key_kind,
           unnest([match_name, category, phone, website]) AS key_value
    FROM places
    UNION ALL SELECT fsq_id, osm_id, 'trigram', unnest(trigrams) FROM places
) WHERE key_value <> '' GROUP BY ALL
