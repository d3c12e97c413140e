-- uses: records, multi_source_entities
WITH voters AS (
    SELECT *, count(nullif(name, '')) OVER (PARTITION BY entity_key, name) AS for_name,
           count(nullif(address, '')) OVER (PARTITION BY entity_key, address) AS for_address,
           count(nullif(category, '')) OVER (PARTITION BY entity_key, category) AS for_category,
           count(phone) OVER (PARTITION BY entity_key, phone) AS for_phone,
           count(website) OVER (PARTITION BY entity_key, website) AS for_website
    FROM multi_source_entities JOIN records USING (place_key)
)
SELECT entity_key, members, list_sort(list(DISTINCT source)) AS sources,
       first(nullif(name, '') ORDER BY for_name DESC, place_key) AS name,
       first(nullif(address, '') ORDER BY for_address DESC, place_key) AS address,
       first(nullif(category, '') ORDER BY for_category DESC, place_key) AS category,
       first(phone ORDER BY for_phone DESC, place_key) AS phone,
       first(website ORDER BY for_website DESC, place_key) AS website,
       arg_min(lat, place_key) AS lat, arg_min(lon, place_key) AS lon,
       arg_min(source, place_key) FILTER (lat IS NOT NULL) AS provenance
FROM voters GROUP BY entity_key, members
