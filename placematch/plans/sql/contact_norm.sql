-- uses: places
SELECT place_key, phone AS phone_norm, website AS website_norm FROM places
