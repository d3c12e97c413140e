-- uses: matched_places
SELECT * FROM (
    SELECT fsq_id, osm_type, osm_id, unnest(['name', 'category', 'phone', 'website']) AS field,
           unnest([f.match_name, f.category, f.phone, f.website]) AS fsq_value,
           unnest([o.match_name, o.category, o.phone, o.website]) AS osm_value,
           score AS confidence
    FROM matched_places
) WHERE fsq_value <> '' AND osm_value <> '' AND fsq_value <> osm_value
