-- uses: name_links
SELECT key_a, key_b, source, distance_km, name_jaccard FROM name_links
WHERE key_a < key_b AND source = other_source AND key_b NOT LIKE 'other/%'
