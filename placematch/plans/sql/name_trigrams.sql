-- uses: places
SELECT place_key, trigrams AS name_trigram FROM places
