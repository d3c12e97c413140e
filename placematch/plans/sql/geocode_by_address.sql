-- uses: records, standard_addresses
WITH addressed AS (
    SELECT place_key, r.lat, r.lon, coalesce(r.lat <> 0 OR r.lon <> 0, false) AS located, town, street,
           regexp_extract(house_number, '^[0-9]+') AS digits,
           CASE WHEN length(digits) <= 9 THEN digits::INT END AS number
    FROM records r LEFT JOIN standard_addresses USING (place_key)
),
points AS (
    SELECT town, street, number, quantile_disc(lat, 0.5) AS lat, quantile_disc(lon, 0.5) AS lon
    FROM addressed WHERE located AND number IS NOT NULL GROUP BY ALL
),
around AS (
    SELECT place_key, a.number,
           max({number: p.number, lat: p.lat, lon: p.lon}) FILTER (p.number <= a.number) AS low,
           min({number: p.number, lat: p.lat, lon: p.lon}) FILTER (p.number >= a.number) AS high,
           first({lat: p.lat, lon: p.lon} ORDER BY abs(p.number - a.number), p.number) AS closest
    FROM addressed a LEFT JOIN points p USING (town, street) WHERE NOT located GROUP BY ALL
),
judged AS (
    SELECT *, (number - low.number) / (high.number - low.number) AS share,
           low.lon + share * ((high.lon - low.lon + 540) % 360 - 180) AS unwrapped,
           CASE WHEN number IS NULL THEN 'no_address'
                WHEN closest.lat IS NULL THEN 'unknown_street'
                WHEN low.number = number THEN 'exact'
                WHEN 2 * 6371 * asin(least(1, coalesce(sqrt(
                    pow(sin(radians(high.lat - low.lat) / 2), 2) + cos(radians(low.lat))
                    * cos(radians(high.lat)) * pow(sin(radians(high.lon - low.lon) / 2), 2)
                ), 1))) < 1 THEN 'interpolated'
                ELSE 'nearest' END AS method
    FROM around
)
SELECT place_key, method,
       if(method = 'interpolated', low.lat + share * (high.lat - low.lat), closest.lat) AS lat,
       if(method = 'interpolated', unwrapped - 360 * sign(unwrapped) * (abs(unwrapped) > 180)::INT,
          closest.lon) AS lon
FROM judged
