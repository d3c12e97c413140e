-- uses: merged_neighbours
WITH RECURSIVE near AS (
    SELECT poi_key, other_key, count(*) OVER (PARTITION BY poi_key) > 4 AS is_core
    FROM merged_neighbours
    WHERE distance_km < 0.05 AND category IN ('restaurant', 'cafe', 'bar')
      AND other_category IN ('restaurant', 'cafe', 'bar')
),
reach(other_key, origin) AS (
    SELECT poi_key, poi_key FROM near WHERE is_core
    UNION SELECT poi_key, origin FROM reach JOIN near USING (other_key)
    WHERE is_core AND origin < poi_key
),
labeled AS (
    SELECT poi_key, is_core, min(origin) AS hotspot_key
    FROM near LEFT JOIN reach USING (other_key) GROUP BY ALL
)
SELECT poi_key,
       CASE WHEN is_core THEN 'core' WHEN hotspot_key IS NULL THEN 'noise'
            ELSE 'border' END AS role,
       hotspot_key,
       nullif(count(hotspot_key) OVER (PARTITION BY hotspot_key), 0) AS hotspot_places
FROM labeled
