-- uses: merged_neighbours
WITH RECURSIVE near AS (
    SELECT * FROM merged_neighbours
    WHERE distance_km < 0.05 AND list_has_all(string_split(
        'restaurant cafe bar bank hotel store school park pharmacy hospital parking museum church '
        || 'transport', ' '), [coalesce(category, ''), coalesce(other_category, '')])
),
used AS (
    SELECT poi_key, category, list(other_key) AS neighbours FROM near GROUP BY ALL
),
instances(kinds, members, shared_neighbours) AS (
    SELECT [category], [poi_key], neighbours FROM used
    UNION ALL
    SELECT kinds || [category], members || [poi_key], list_intersect(shared_neighbours, neighbours)
    FROM (SELECT *, unnest(shared_neighbours) AS poi_key FROM instances) JOIN used USING (poi_key)
    WHERE category > kinds[-1]
),
shares AS (
    SELECT kinds, category, count(DISTINCT member) AS taking_part
    FROM (SELECT kinds, unnest(kinds) AS category, unnest(members) AS member FROM instances)
    WHERE len(kinds) > 1 GROUP BY ALL
)
SELECT array_to_string(kinds, '+') AS pattern, len(kinds)::INT AS pattern_size,
       sum(taking_part)::BIGINT AS places, min(taking_part / total) AS participation
FROM shares JOIN (SELECT category, count(*) AS total FROM used GROUP BY ALL) USING (category)
GROUP BY kinds HAVING bool_and(10 * taking_part >= total)
