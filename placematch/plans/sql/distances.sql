-- The distance of every ordered pair of records that is under 300 metres apart.
-- uses: records
SELECT * FROM (
    SELECT a.place_key AS key_a, b.place_key AS key_b,
           2 * 6371 * asin(sqrt(
               pow(sin(radians(b.lat - a.lat) / 2), 2) + cos(radians(a.lat))
               * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2)
           )) AS distance_km
    FROM records a JOIN records b ON b.lat BETWEEN a.lat - 0.003 AND a.lat + 0.003
) WHERE distance_km < 0.3
