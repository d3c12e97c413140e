-- uses: merged_neighbours
WITH needs AS (
    SELECT floor(100 * lat)::INT AS cell_y, floor(100 * lon)::INT AS cell_x, in_reach,
           unnest(['cafe', 'pharmacy', 'bank']) AS category
    FROM (
        SELECT poi_key, lat, lon, list(DISTINCT coalesce(other_category, '')) AS in_reach
        FROM merged_neighbours GROUP BY ALL
    )
),
cells AS (
    SELECT category, cell_y, cell_x, count(*) AS places,
           count(*) FILTER (NOT list_contains(in_reach, category)) AS unserved
    FROM needs GROUP BY ALL
)
SELECT category,
       row_number() OVER (
           PARTITION BY category ORDER BY unserved DESC, cell_y, cell_x)::INT AS site_no,
       cell_y, cell_x, places, unserved
FROM cells WHERE unserved > 0 QUALIFY site_no <= 50
