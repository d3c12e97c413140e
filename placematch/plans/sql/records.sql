-- Every distinct place of every source with its simple features.
WITH map_rows AS (
    SELECT *, CASE WHEN json_valid(tags) THEN tags::JSON END AS doc
    FROM (SELECT DISTINCT * FROM osm_raw)
),
common AS (
    SELECT 'fsq/' || id AS place_key, 'fsq' AS source, id AS fsq_id, NULL AS osm_type,
           NULL::BIGINT AS osm_id, name, formatted_address AS address, lat, lng AS lon,
           categories AS category_text,
           CASE WHEN categories <> '' THEN split_part(categories, ',', 1) END AS label,
           phone AS phone_text, website AS website_text
    FROM (SELECT DISTINCT * FROM fsq_raw)
    UNION ALL
    SELECT 'osm/' || type || '/' || id, 'osm', NULL, type, id, name, address, lat, lon, amenity,
           coalesce(amenity, ''),
           CASE WHEN json_type(doc, '$.phone') = 'VARCHAR' THEN doc ->> '$.phone' END,
           CASE WHEN json_type(doc, '$.website') = 'VARCHAR' THEN doc ->> '$.website' END
    FROM map_rows
    UNION ALL
    SELECT 'other/' || record_id, source_name, NULL, NULL, NULL, name, address, lat, lon,
           NULL, NULL, NULL, NULL
    FROM other_places
),
cleaned AS (
    SELECT * REPLACE (
               CASE WHEN abs(lat) <= 90 AND abs(lon) <= 180 THEN lat END AS lat,
               CASE WHEN abs(lat) <= 90 AND abs(lon) <= 180 THEN lon END AS lon,
               regexp_replace(lower(label), '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS label
           ),
           regexp_replace(lower(website_text), '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS url,
           regexp_replace(lower(coalesce(name, '')), '[^a-z0-9]', '', 'g') AS squashed,
           regexp_extract_all(regexp_replace(lower(name), '[^a-z0-9 ]', '', 'g'), '[^ ]+') AS words
    FROM common
)
SELECT * EXCLUDE (url, words),
       CASE
           WHEN regexp_matches(label, 'restaurant|food|eatery|diner|bistro') THEN 'restaurant'
           WHEN regexp_matches(label, 'cafe|coffee') THEN 'cafe'
           WHEN regexp_matches(label, 'bar|pub|tavern') THEN 'bar'
           WHEN regexp_matches(label, 'bank|atm') THEN 'bank'
           WHEN regexp_matches(label, 'hotel|motel|hostel|inn') THEN 'hotel'
           WHEN regexp_matches(label, 'store|shop|retail|convenience|market|grocery') THEN 'store'
           WHEN regexp_matches(label, 'school|college|university|academy') THEN 'school'
           WHEN regexp_matches(label, 'park|playground|garden') THEN 'park'
           WHEN regexp_matches(label, 'pharmacy') THEN 'pharmacy'
           WHEN regexp_matches(label, 'hospital|clinic|medical') THEN 'hospital'
           WHEN regexp_matches(label, 'parking|garage') THEN 'parking'
           WHEN regexp_matches(label, 'museum|gallery') THEN 'museum'
           WHEN regexp_matches(label, 'church|temple|mosque|synagogue') THEN 'church'
           WHEN regexp_matches(label, 'station|bus|train|subway|metro|tram|airport')
               THEN 'transport'
           ELSE label
       END AS category,
       nullif(regexp_replace(phone_text, '\P{Nd}', '', 'g'), '') AS phone,
       nullif(rtrim(regexp_replace(regexp_replace(url, '^https?://', ''), '^www\.', ''), '/'), '')
           AS website,
       CASE WHEN name <> '' THEN coalesce(array_to_string(
           CASE WHEN words[-1] IN (
               'inc', 'llc', 'ltd', 'corp', 'co', 'pllc', 'plc', 'gmbh', 'ag', 'sa', 'sarl', 'bv',
               'oy', 'ab', 'nv', 'spa', 'sas', 'kft', 'sro', 'as', 'aps', 'oyj', 'pty', 'pte'
           ) THEN array_pop_back(words) ELSE words END, ' '), '')
       END AS match_name,
       list_sort(list_distinct([substr(squashed, i, 3) FOR i IN range(1, length(squashed) - 1)]))
           AS trigrams
FROM cleaned
