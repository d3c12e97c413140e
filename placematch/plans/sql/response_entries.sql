-- One row per identified element of a good map response.
WITH elements AS (
    SELECT run_id, fetched_at, response_id, generate_subscripts(items, 1)::INT - 1 AS entry_no,
           unnest(items) AS item
    FROM (
        SELECT *, json_extract(try_cast(body AS JSON), '$.elements[*]') AS items
        FROM osm_responses WHERE http_status = 200
    )
),
typed AS (
    SELECT *,
           if(json_type(item, '$.id') LIKE '%INT', try_cast(item ->> '$.id' AS BIGINT), NULL) AS id,
           [if(json_type(v) = 'VARCHAR', v ->> '$', NULL) FOR v IN json_extract(item,
               ['$.type', '$.tags.name', '$.tags.amenity', '$.tags."addr:full"'])] AS texts,
           [if(json_type(v) IN ('DOUBLE', 'BIGINT', 'UBIGINT'), v::DOUBLE, NULL) FOR v IN
               json_extract(item, ['$.lat', '$.lon', '$.center.lat', '$.center.lon'])] AS point,
           if(json_type(item, '$.tags') = 'OBJECT', (item -> '$.tags')::VARCHAR, '{}') AS tags
    FROM elements
)
SELECT run_id, fetched_at, response_id, entry_no, id, texts[1] AS type,
       coalesce(nullif(point[1], 0), point[3]) AS lat,
       coalesce(nullif(point[2], 0), point[4]) AS lon,
       texts[2] AS name, texts[3] AS amenity, texts[4] AS address, tags,
       list_contains(json_keys(tags), 'disused:amenity') AS closed
FROM typed WHERE id IS NOT NULL AND texts[1] IS NOT NULL
