-- Every pair of a squashed feed name and map name whose trigram Jaccard is at least one half.
-- uses: places
WITH runs AS (
    SELECT source, squashed, places, len(trigrams) AS size, unnest(trigrams) AS trigram
    FROM (SELECT source, squashed, trigrams, count(*) AS places FROM places GROUP BY ALL)
)
SELECT f.squashed AS fsq_name, o.squashed AS osm_name,
       count(*) / (f.size + o.size - count(*)) AS jaccard,
       f.places AS fsq_places, o.places AS osm_places
FROM runs f JOIN runs o USING (trigram) WHERE f.source = 'fsq' AND o.source = 'osm'
GROUP BY f.squashed, o.squashed, f.size, o.size, f.places, o.places HAVING jaccard >= 0.5
