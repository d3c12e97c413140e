-- uses: matched_places
SELECT osm_type, osm_id, tag_key, suggested_value, fsq_id, score AS confidence
FROM (
    SELECT *, unnest(['name', 'addr:full', 'phone', 'website']) AS tag_key,
           unnest([f.name, f.address, f.phone_text, f.website_text]) AS suggested_value,
           unnest([f.name, f.address, f.phone, f.website]) AS offered,
           unnest([o.name, o.address, o.phone, o.website]) AS present
    FROM matched_places
)
WHERE regexp_matches(offered, '[^\t-\r\x85\pZ]')
  AND NOT regexp_matches(coalesce(present, ''), '[^\t-\r\x85\pZ]')
