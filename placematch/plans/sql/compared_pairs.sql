-- The pairs under 100 metres with the cosine of their names.
-- uses: wide_pairs, name_vectors
SELECT p.*, coalesce(list_dot_product(a.vector, b.vector), 0) AS name_cosine
FROM wide_pairs p
JOIN name_vectors a ON a.name = coalesce(f.name, '')
JOIN name_vectors b ON b.name = coalesce(o.name, '')
