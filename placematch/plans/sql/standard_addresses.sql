-- The records that have a street address, with its three parts in their standard form.
-- uses: records
WITH tagged AS (
    SELECT DISTINCT type AS osm_type, id AS osm_id, [doc ->> path FOR path IN paths] AS parts
    FROM (
        SELECT *, CASE WHEN json_valid(tags) THEN tags::JSON END AS doc,
               ['/addr:housenumber', '/addr:street', '/addr:city'] AS paths
        FROM osm_raw
    )
    WHERE [coalesce(json_type(doc, path), '') FOR path IN paths] = ['VARCHAR', 'VARCHAR', 'VARCHAR']
),
lines AS (
    SELECT *, string_split(string_split(address, chr(10))[-1], ',') AS fields,
           regexp_extract_all(fields[1], '[^\t-\r\x85\pZ]+') AS first_words
    FROM records LEFT JOIN tagged USING (osm_type, osm_id)
),
split AS (
    SELECT *, [
        regexp_extract_all(lower(part), '[^\t-\r\x85\pZ]+')
        FOR part IN coalesce(parts, [first_words[1], array_to_string(first_words[2:], ' '), fields[2]])
    ] AS w
    FROM lines
),
standard AS (
    SELECT *, array_to_string(w[1], ' ') AS house_number,
           array_to_string(array_pop_back(w[2]) || [
               CASE w[2][-1] WHEN 'st' THEN 'street' WHEN 'ave' THEN 'avenue' WHEN 'rd' THEN 'road'
                   WHEN 'ln' THEN 'lane' WHEN 'sq' THEN 'square' WHEN 'wy' THEN 'way'
                   ELSE w[2][-1] END
           ], ' ') AS street,
           array_to_string(if(w[3][-1] SIMILAR TO '[0-9]+', array_pop_back(w[3]), w[3]), ' ') AS town
    FROM split
)
SELECT * FROM standard WHERE regexp_matches(house_number, '^[0-9]') AND street <> '' AND town <> ''
