-- uses: merged_neighbours
SELECT poi_key, category, count(*) - 1 AS neighbors,
       count(*) FILTER (other_category = category) - 1 AS competitors,
       min(distance_km) FILTER (other_category = category AND other_key <> poi_key)
           AS nearest_competitor_km
FROM merged_neighbours WHERE category IS NOT NULL GROUP BY ALL
