-- uses: multi_source_entities, entities_after_fetches
WITH shared AS (
    SELECT a.entity_key AS old_key, b.entity_key, a.members AS old_members, count(*) AS places
    FROM multi_source_entities a JOIN entities_after_fetches b USING (place_key) GROUP BY ALL
),
heirs AS (SELECT DISTINCT ON (old_key) * FROM shared ORDER BY places DESC, entity_key),
kept AS (SELECT DISTINCT ON (entity_key) * FROM heirs ORDER BY places DESC, old_key),
live AS (
    SELECT coalesce('1:' || old_key, '2:' || entity_key) AS stable_id,
           CASE WHEN places = members AND places = old_members THEN 'same'
                WHEN old_key IS NOT NULL THEN 'changed'
                WHEN entity_key IN (SELECT entity_key FROM shared) THEN 'split'
                ELSE 'new' END AS status,
           stable_id AS current_id, entity_key, members
    FROM (SELECT DISTINCT entity_key, members FROM entities_after_fetches)
    LEFT JOIN kept USING (entity_key)
)
SELECT * FROM live
UNION ALL
SELECT '1:' || old_key, if(current_id IS NULL, 'retired', 'merged'), current_id, entity_key, members
FROM (SELECT DISTINCT entity_key AS old_key FROM multi_source_entities)
LEFT JOIN heirs USING (old_key) LEFT JOIN live USING (entity_key)
WHERE old_key NOT IN (SELECT old_key FROM kept)
