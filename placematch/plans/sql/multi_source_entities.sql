-- uses: records, name_links
WITH RECURSIVE reach(place_key, origin) AS (
    SELECT place_key, place_key FROM records
    UNION SELECT key_b, origin FROM reach JOIN name_links ON key_a = place_key WHERE origin < key_b
)
SELECT *, count(*) OVER (PARTITION BY entity_key) AS members
FROM (SELECT place_key, min(origin) AS entity_key FROM reach GROUP BY ALL)
