-- uses: name_links, multi_source_entities
WITH RECURSIVE in_no_triangle AS (
    SELECT * FROM name_links l
    WHERE key_a < key_b AND NOT EXISTS (
        FROM name_links x JOIN name_links y ON y.key_a = x.key_b
        WHERE x.key_a = l.key_a AND y.key_b = l.key_b AND x.key_b NOT IN (l.key_a, l.key_b)
    )
),
reach(key_a, key_b, reached) AS (
    SELECT key_a, key_b, key_a FROM in_no_triangle
    UNION
    SELECT r.key_a, r.key_b, l.key_b FROM reach r JOIN name_links l ON l.key_a = reached
    WHERE (l.key_a, l.key_b) <> (r.key_a, r.key_b)
),
sides AS (
    SELECT key_a, key_b, count(*) AS places_a FROM reach
    GROUP BY ALL HAVING bool_and(reached <> key_b)
)
SELECT key_a, key_b, entity_key, distance_km, name_jaccard, places_a, members - places_a AS places_b
FROM sides JOIN in_no_triangle USING (key_a, key_b) JOIN multi_source_entities ON place_key = key_a
WHERE members >= 3
