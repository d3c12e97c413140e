-- uses: page_entries
WITH sightings AS (
    SELECT DISTINCT ON (id, fetched_at) id, fetched_at,
           struct_pack(name, lat, lng, formatted_address, categories, website, phone) AS state
    FROM page_entries WHERE id IS NOT NULL ORDER BY page_id DESC, entry_no DESC
),
marked AS (
    SELECT *, state IS DISTINCT FROM lag(state) OVER (PARTITION BY id ORDER BY fetched_at) AS starts
    FROM sightings
),
versions AS (
    SELECT id, state, version_no, min(fetched_at) AS valid_from, count(*) AS sightings
    FROM (
        SELECT *, sum(starts::INT) OVER (PARTITION BY id ORDER BY fetched_at)::INT AS version_no
        FROM marked
    ) GROUP BY ALL
)
SELECT id, state.*, version_no, valid_from,
       lead(valid_from) OVER (PARTITION BY id ORDER BY version_no) AS valid_to, sightings
FROM versions
