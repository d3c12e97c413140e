SELECT * FROM (
    SELECT f.id AS fsq_id, o.id AS osm_id,
           2 * 6371 * asin(sqrt(
               pow(sin(radians(o.lat - f.lat) / 2), 2) + cos(radians(f.lat))
               * cos(radians(o.lat)) * pow(sin(radians(o.lon - f.lng) / 2), 2)
           )) AS distance_km
    FROM (FROM fsq_raw WHERE abs(lat) <= 90 AND abs(lng) <= 180) f
    JOIN (FROM osm_raw WHERE abs(lat) <= 90 AND abs(lon) <= 180) o
      ON o.lat BETWEEN f.lat - 0.001 AND f.lat + 0.001
) WHERE distance_km < 0.025
