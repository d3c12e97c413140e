-- uses: places
SELECT place_key, category AS category_canon FROM places
