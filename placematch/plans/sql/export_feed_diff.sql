-- uses: export_rows
WITH compared AS (
    SELECT id, e.id IS NOT NULL AS in_export, f.id IS NOT NULL AS in_feed, list_filter([
        if(coalesce(e.name, '') <> coalesce(f.name, ''), 'name', NULL),
        if(e.lat IS DISTINCT FROM if(isnan(f.lat), NULL, f.lat), 'lat', NULL),
        if(e.lng IS DISTINCT FROM if(isnan(f.lng), NULL, f.lng), 'lng', NULL),
        if(e.formatted_address <> coalesce(f.formatted_address, ''), 'formatted_address', NULL),
        if(e.categories <> coalesce(f.categories, ''), 'categories', NULL),
        if(e.website <> coalesce(f.website, ''), 'website', NULL),
        if(e.phone <> coalesce(f.phone, ''), 'phone', NULL)
    ], lambda changed: changed IS NOT NULL) AS changes
    FROM (SELECT DISTINCT * FROM export_rows WHERE id IS NOT NULL) e
    FULL JOIN (SELECT DISTINCT * FROM fsq_raw) f USING (id)
)
SELECT DISTINCT id,
       CASE WHEN count(*) OVER (PARTITION BY id) > 1 THEN 'conflicting'
            WHEN NOT in_feed THEN 'only_export' WHEN NOT in_export THEN 'only_feed'
            WHEN len(changes) > 0 THEN 'changed' ELSE 'same' END AS status,
       if(status = 'changed', changes, []) AS changed_columns
FROM compared
