-- uses: wide_pairs
SELECT *,
       row_number() OVER (
           PARTITION BY fsq_id ORDER BY round(score, 6) DESC, osm_type, osm_id)::INT AS fsq_rank,
       row_number() OVER (
           PARTITION BY osm_type, osm_id ORDER BY round(score, 6) DESC, fsq_id)::INT AS osm_rank
FROM (
    SELECT fsq_id, osm_type, osm_id, distance_km, category_score, phone_website_score,
           1 - distance_km / 0.025 + category_score + phone_website_score AS score
    FROM wide_pairs WHERE distance_km < 0.025
)
