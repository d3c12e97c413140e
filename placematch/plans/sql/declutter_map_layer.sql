-- uses: merged_places
WITH ranked AS (
    SELECT poi_key, lat, lon,
           row_number() OVER (ORDER BY round(confidence, 6) DESC NULLS LAST, poi_key) AS place
    FROM merged_places WHERE lat IS NOT NULL
),
isolated AS (
    SELECT a.poi_key, 2 * 6371 * asin(sqrt(min(
               pow(sin(radians(b.lat - a.lat) / 2), 2) + cos(radians(a.lat))
               * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2)
           ))) AS isolation_km
    FROM ranked a LEFT JOIN ranked b ON b.place < a.place GROUP BY ALL
)
SELECT *, list_min([
           zoom FOR zoom IN range(21) IF coalesce(5000 / pow(2, zoom) <= isolation_km, true)
       ])::INT AS min_zoom
FROM isolated
