-- uses: places
WITH valid AS (
    SELECT * FROM (
        SELECT request_id, [try_cast(edge AS DOUBLE) FOR edge IN string_split(bbox, ',')] AS box,
               lower(coalesce(nullif(search_term, ''), 'food')) AS term,
               coalesce(distance_threshold, 25) / 1000 AS km
        FROM area_requests
        WHERE regexp_full_match(bbox || ',', '( *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *,){4}')
    ) WHERE box[1] <= box[3] AND box[2] <= box[4] AND km > 0 AND isfinite(km)
),
inside AS (
    SELECT * FROM valid
    JOIN places ON lon BETWEEN box[1] AND box[3] AND lat BETWEEN box[2] AND box[4]
    WHERE if(source = 'osm', category_text IS NOT NULL,
             contains(lower(name), term) OR contains(lower(category_text), term))
),
counts AS (
    SELECT request_id, count(fsq_id) AS fsq_places, count(osm_id) AS osm_places
    FROM valid LEFT JOIN inside USING (request_id) GROUP BY request_id
),
scored AS (
    SELECT request_id, f.km,
           2 * 6371 * asin(sqrt(
               pow(sin(radians(o.lat - f.lat) / 2), 2) + cos(radians(f.lat))
               * cos(radians(o.lat)) * pow(sin(radians(o.lon - f.lon) / 2), 2)
           )) AS distance_km,
           1 - distance_km / f.km + coalesce(f.category = nullif(o.category, ''), false)::INT
               + coalesce(f.phone = o.phone OR f.website = o.website, false)::INT AS score
    FROM inside f JOIN inside o USING (request_id) WHERE f.source = 'fsq' AND o.source = 'osm'
),
outcomes AS (
    SELECT counts.*, count(score) AS pairs, max(score) AS best_score
    FROM counts LEFT JOIN (FROM scored WHERE distance_km < km) USING (request_id) GROUP BY ALL
)
SELECT request_id, if(fsq_places > 0 AND osm_places > 0, 'success', 'error') AS status,
       fsq_places, osm_places, pairs, best_score
FROM area_requests LEFT JOIN outcomes USING (request_id)
