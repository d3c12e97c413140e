-- uses: wide_pairs
SELECT f.label AS fsq_label, o.label AS osm_amenity, count(*) AS pairs,
       count(*) / sum(count(*)) OVER (PARTITION BY f.label) AS label_share,
       bool_and(f.category = o.category) AS rules_agree
FROM wide_pairs
WHERE distance_km < 0.025 AND name_jaccard >= 0.5 AND f.label <> '' AND o.label <> ''
GROUP BY f.label, o.label
