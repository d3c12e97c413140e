-- uses: places
WITH held AS (
    SELECT *, count(*) OVER (PARTITION BY source, kind, value) AS holders
    FROM (SELECT *, unnest([1, 2]) AS kind, unnest([phone, website]) AS value FROM places)
)
SELECT * FROM (
    SELECT f.fsq_id, o.osm_type, o.osm_id, coalesce(f.phone = o.phone, false) AS same_phone,
           coalesce(f.website = o.website, false) AS same_website,
           bool_or(f.holders = 1 AND o.holders = 1) AS sole,
           2 * 6371 * asin(sqrt(
               pow(sin(radians(o.lat - f.lat) / 2), 2) + cos(radians(f.lat))
               * cos(radians(o.lat)) * pow(sin(radians(o.lon - f.lon) / 2), 2)
           )) AS distance_km
    FROM held f JOIN held o USING (kind, value)
    WHERE f.source = 'fsq' AND o.source = 'osm' GROUP BY ALL
) WHERE sole OR distance_km < 0.1
