-- Every distinct name with its number of known words and its unit vector, if it has one.
-- uses: places
WITH names AS (SELECT DISTINCT coalesce(name, '') AS name FROM places),
known AS (
    SELECT name, vec
    FROM (SELECT name, unnest(regexp_extract_all(lower(name), '[\pL\p{Nd}]+')) AS token FROM names)
    JOIN token_vectors USING (token)
    WHERE len(vec) = 384 AND len([value FOR value IN vec IF isfinite(value)]) = 384
),
sums AS (
    SELECT name, any_value(words) AS words, list(total ORDER BY axis) AS total,
           sqrt(sum(total * total)) AS size
    FROM (
        SELECT name, axis, count(*) AS words, sum(value::DOUBLE) AS total
        FROM (SELECT name, unnest(vec) AS value, unnest(range(384)) AS axis FROM known) GROUP BY ALL
    ) GROUP BY name
)
SELECT name, coalesce(words, 0)::INT AS known_words,
       CASE WHEN size > 0 THEN [value / size FOR value IN total] END AS vector
FROM names LEFT JOIN sums USING (name)
