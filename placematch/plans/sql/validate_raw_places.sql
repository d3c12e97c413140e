WITH counted AS (
    SELECT 'fsq/' || id AS place_key, name, lat, lng AS lon, count(*) AS row_count,
           false AS shared, false AS bad_tags
    FROM fsq_raw GROUP BY ALL
    UNION ALL
    SELECT 'osm/' || type || '/' || id, name, lat, lon, count(*),
           count(*) OVER (PARTITION BY id) > 1,
           json_type(try_cast(tags AS JSON)) IS DISTINCT FROM 'OBJECT'
    FROM osm_raw GROUP BY id, type, name, lat, lon, tags
)
SELECT * FROM (
    SELECT place_key, unnest([
        if(row_count > 1, 'repeated', NULL),
        if(shared, 'shared_id', NULL),
        if(lat IS NULL OR lon IS NULL OR isnan(lat) OR isnan(lon), 'no_coordinates', NULL),
        if(abs(lat) > 90 AND NOT isnan(lat) OR abs(lon) > 180 AND NOT isnan(lon),
           'out_of_range', NULL),
        if(lat = 0 AND lon = 0, 'zero_point', NULL),
        if(regexp_matches(name, '[^\t-\r\x85\pZ]'), NULL, 'no_name'),
        if(bad_tags, 'bad_tags', NULL)
    ]) AS problem, row_count FROM counted
) WHERE problem IS NOT NULL
