-- uses: records
SELECT place_key, source, name, address, lat, lon, match_name, trigrams AS name_trigram,
       category AS category_canon, phone AS phone_norm, website AS website_norm
FROM records
