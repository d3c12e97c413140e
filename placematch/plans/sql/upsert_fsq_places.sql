-- uses: page_entries
WITH latest AS (
    SELECT DISTINCT ON (id) * FROM page_entries WHERE id IS NOT NULL
    ORDER BY fetched_at DESC, page_id DESC, entry_no DESC
)
SELECT id, name, lat, lng, formatted_address, categories, website, phone, fetched_at,
       if(id IN (SELECT id FROM fsq_raw), 'replaced', 'inserted') AS outcome
FROM latest
UNION ALL
SELECT DISTINCT * REPLACE (if(isnan(lat), NULL, lat) AS lat, if(isnan(lng), NULL, lng) AS lng),
       NULL, 'kept'
FROM fsq_raw ANTI JOIN latest USING (id)
