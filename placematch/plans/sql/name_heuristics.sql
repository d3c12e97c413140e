-- uses: places
SELECT place_key, lower(nullif(name, '')) AS name_lower,
       regexp_replace(name_lower, '[^a-z0-9 ]', '', 'g') AS name_no_punct,
       replace(name_no_punct, ' ', '') AS name_no_punct_space,
       match_name AS name_no_legal_suffix,
       len(regexp_extract_all(coalesce(name, ''), '[^\t-\r\x85\pZ]+'))::INT AS name_token_count,
       length(coalesce(name, ''))::INT AS name_length
FROM places
