-- uses: standard_addresses
SELECT f.fsq_id, o.osm_type, o.osm_id, house_number, street, town,
       len(list_intersect(f.trigrams, o.trigrams))
           / greatest(list_unique(f.trigrams || o.trigrams), 1) AS name_jaccard,
       2 * 6371 * asin(sqrt(
           pow(sin(radians(o.lat - f.lat) / 2), 2) + cos(radians(f.lat))
           * cos(radians(o.lat)) * pow(sin(radians(o.lon - f.lon) / 2), 2)
       )) AS distance_km
FROM standard_addresses f JOIN standard_addresses o USING (house_number, street, town)
WHERE f.source = 'fsq' AND o.source = 'osm'
