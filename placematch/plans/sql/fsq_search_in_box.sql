SELECT DISTINCT * FROM fsq_raw
WHERE (contains(lower(name), 'food') OR contains(lower(categories), 'food'))
  AND lng BETWEEN -74.020325 AND -73.907 AND lat BETWEEN 40.700292 AND 40.877483
