WITH tagged AS (
    SELECT DISTINCT id, type, tags FROM osm_raw WHERE json_type(try_cast(tags AS JSON)) = 'OBJECT'
),
entries AS (
    SELECT DISTINCT ON (p.id, p.type, e.key) e.key AS tag_key, e.type, e.value ->> '$' AS value
    FROM tagged p, json_each(p.tags) e ORDER BY e.id DESC
)
SELECT tag_key, sum(holders)::BIGINT AS places, count(*) AS distinct_values,
       first(value ORDER BY holders DESC, value) AS top_value, max(holders) AS top_value_places
FROM (SELECT tag_key, value, count(*) AS holders FROM entries WHERE type = 'VARCHAR' GROUP BY ALL)
GROUP BY tag_key
