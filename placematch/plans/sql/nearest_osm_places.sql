-- uses: places
WITH closest AS (
    SELECT fsq_id,
           min({'rounded': round(km, 6), 'kind': osm_type, 'id': osm_id, 'km': km}, 3) AS top
    FROM (
        SELECT f.fsq_id, o.osm_type, o.osm_id,
               2 * 6371 * asin(sqrt(
                   pow(sin(radians(o.lat - f.lat) / 2), 2) + cos(radians(f.lat))
                   * cos(radians(o.lat)) * pow(sin(radians(o.lon - f.lon) / 2), 2)
               )) AS km
        FROM places f JOIN places o ON f.source = 'fsq' AND o.source = 'osm'
        WHERE f.lat IS NOT NULL AND o.lat IS NOT NULL
    ) GROUP BY fsq_id
)
SELECT fsq_id, neighbor_no, hit.kind AS osm_type, hit.id AS osm_id, hit.km AS distance_km
FROM (SELECT fsq_id, generate_subscripts(top, 1)::INT AS neighbor_no, unnest(top) hit FROM closest)
