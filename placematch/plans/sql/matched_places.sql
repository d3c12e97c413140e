-- The mutually best pairs with all features of both places.
-- uses: mutual_best_matches, wide_pairs
SELECT m.*, f, o FROM mutual_best_matches m JOIN wide_pairs USING (fsq_id, osm_type, osm_id)
