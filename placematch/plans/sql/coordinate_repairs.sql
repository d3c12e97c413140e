-- uses: places, mutual_best_matches
WITH held AS (
    SELECT * FROM (SELECT *, unnest([1, 2]) AS kind, unnest([phone, website]) AS value FROM places)
    WHERE if(kind = 1, length(value) >= 7 AND list_unique(string_split(value, '')) >= 3,
             regexp_matches(value, '^[^ /]+\.\pL{2,}([/:?#]|$)'))
    QUALIFY count(*) OVER (PARTITION BY source, kind, value) = 1
),
twins AS (
    SELECT * FROM (
        SELECT DISTINCT f.fsq_id, o.osm_type, o.osm_id,
               2 * len(list_intersect(f.trigrams, o.trigrams))
                   >= greatest(list_unique(f.trigrams || o.trigrams), 1) AS names_agree,
               2 * 6371 * asin(sqrt(
                   pow(sin(radians(o.lat - f.lat) / 2), 2) + cos(radians(f.lat))
                   * cos(radians(o.lat)) * pow(sin(radians(o.lon - f.lon) / 2), 2)
               )) AS distance_km
        FROM held f JOIN held o USING (kind, value) WHERE f.source = 'fsq' AND o.source = 'osm'
    ) QUALIFY count(*) OVER (PARTITION BY fsq_id) = 1
),
compared AS (
    SELECT t.*, o.lat AS suggested_lat, o.lon AS suggested_lon, f.lat, f.lng,
           2 * 6371 * asin(sqrt(
               pow(sin(radians(o.lat - f.lng) / 2), 2) + cos(radians(f.lng))
               * cos(radians(o.lat)) * pow(sin(radians(o.lon - f.lat) / 2), 2)
           )) AS swapped_km
    FROM twins t
    JOIN places o USING (osm_type, osm_id)
    JOIN (SELECT DISTINCT * FROM fsq_raw) f ON f.id = t.fsq_id
    WHERE abs(o.lat) + abs(o.lon) > 0 AND coalesce(distance_km >= 0.5, true)
)
SELECT fsq_id,
       CASE WHEN coalesce(isnan(lat + lng), true) THEN 'missing'
            WHEN swapped_km < 0.5 THEN 'swapped' WHEN distance_km IS NULL THEN 'out_of_range'
            WHEN lat = 0 AND lng = 0 THEN 'zero_point' WHEN names_agree THEN 'far_off' END AS fault,
       osm_type, osm_id, suggested_lat, suggested_lon, distance_km,
       fsq_id IN (SELECT fsq_id FROM mutual_best_matches) AS matched_nearby
FROM compared WHERE fault IS NOT NULL
