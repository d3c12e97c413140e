-- uses: wide_pairs
SELECT threshold_m, count(fsq_id) AS pairs,
       count(*) FILTER (category_score + phone_website_score > 0) AS supported_pairs,
       count(DISTINCT fsq_id) AS fsq_paired, count(DISTINCT o.place_key) AS osm_paired,
       count(DISTINCT fsq_id) FILTER (partners > 1) AS fsq_ambiguous
FROM (
    SELECT *, count(*) OVER (PARTITION BY threshold_m, fsq_id) AS partners
    FROM (SELECT unnest([5, 10, 25, 50, 100]) AS threshold_m)
    LEFT JOIN wide_pairs ON distance_km < threshold_m / 1000
) GROUP BY threshold_m
