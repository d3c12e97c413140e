-- uses: places, tiled_places
WITH branches AS (
    SELECT *, count(category) OVER (PARTITION BY chain_name, category) AS category_votes,
           count(website) OVER (PARTITION BY chain_name, website) AS website_votes
    FROM tiled_places JOIN (SELECT DISTINCT name, match_name AS chain_name FROM places) USING (name)
    WHERE chain_name <> ''
)
SELECT chain_name, count(*) AS places, count(fsq_id) AS in_fsq, count(osm_id) AS in_osm,
       count(DISTINCT nullif(tile, 'none')) AS tiles,
       first(category ORDER BY category_votes DESC, category) AS top_category,
       first(website ORDER BY website_votes DESC, website) AS top_website
FROM branches GROUP BY chain_name HAVING count(*) >= 5
