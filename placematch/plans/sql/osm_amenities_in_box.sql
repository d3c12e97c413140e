SELECT DISTINCT * FROM osm_raw
WHERE amenity IS NOT NULL
  AND lon BETWEEN -74.020325 AND -73.907 AND lat BETWEEN 40.700292 AND 40.877483
