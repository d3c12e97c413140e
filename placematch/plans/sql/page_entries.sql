-- One row per entry of a good feed page.
-- uses: good_pages
WITH entries AS (
    SELECT run_id, fetched_at, page_id, generate_subscripts(results, 1)::INT - 1 AS entry_no,
           unnest(results) AS entry
    FROM (SELECT *, json_extract(doc, '$.results[*]') AS results FROM good_pages)
),
typed AS (
    SELECT *,
           [if(json_type(v) = 'VARCHAR', v ->> '$', NULL) FOR v IN json_extract(entry,
               ['$.fsq_id', '$.name', '$.location.formatted_address', '$.website', '$.tel']
           )] AS texts,
           [if(json_type(v) IN ('DOUBLE', 'BIGINT', 'UBIGINT'), v::DOUBLE, NULL) FOR v IN
               json_extract(entry, ['$.geocodes.main.latitude', '$.geocodes.main.longitude'])
           ] AS point,
           [if(json_type(v, '$.name') = 'VARCHAR', v ->> '$.name', '')
               FOR v IN json_extract(entry, '$.categories[*]')] AS labels
    FROM entries
)
SELECT run_id, fetched_at, page_id, entry_no, texts[1] AS id, texts[2] AS name, point[1] AS lat,
       point[2] AS lng, coalesce(texts[3], '') AS formatted_address,
       coalesce(array_to_string(labels, ', '), '') AS categories, texts[4] AS website,
       texts[5] AS phone
FROM typed
