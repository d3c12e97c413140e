-- uses: supported_pairs
WITH RECURSIVE links AS (
    SELECT fsq_key AS a, osm_key AS b FROM supported_pairs
    UNION ALL SELECT osm_key, fsq_key FROM supported_pairs
),
reach(place_key, origin) AS (
    SELECT a, a FROM links
    UNION SELECT b, origin FROM reach JOIN links ON a = place_key WHERE origin < b
)
SELECT *, count(*) FILTER (place_key LIKE 'fsq/%') OVER (PARTITION BY cluster_key) AS fsq_places,
       count(*) FILTER (place_key LIKE 'osm/%') OVER (PARTITION BY cluster_key) AS osm_places
FROM (SELECT place_key, min(origin) AS cluster_key FROM reach GROUP BY ALL)
