-- uses: key_counts
SELECT key_kind, count(size) AS blocks, coalesce(sum(size), 0)::BIGINT AS comparisons,
       first(key_value ORDER BY size DESC, key_value) AS largest_key, max(size) AS largest_size
FROM (SELECT unnest(['name', 'trigram', 'category', 'phone', 'website']) AS key_kind)
LEFT JOIN (SELECT *, fsq_places * osm_places AS size FROM key_counts WHERE size > 0)
    USING (key_kind)
GROUP BY key_kind
