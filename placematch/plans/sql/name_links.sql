-- Every ordered pair of records under 25 metres apart whose names are similar.
-- uses: records, distances
SELECT * FROM (
    SELECT key_a, key_b, a.source, b.source AS other_source, distance_km,
           len(list_intersect(a.trigrams, b.trigrams))
               / greatest(list_unique(a.trigrams || b.trigrams), 1) AS name_jaccard
    FROM distances JOIN records a ON a.place_key = key_a JOIN records b ON b.place_key = key_b
    WHERE distance_km < 0.025
) WHERE name_jaccard >= 0.5
