-- The merged places with their one-degree tile.
-- uses: merged_places
SELECT *, coalesce(floor(lat)::INT || '_' || floor(lon)::INT, 'none') AS tile FROM merged_places
