-- uses: places
SELECT source, category, count(*) AS places, count(lat) AS with_point,
       count(*) FILTER (regexp_matches(name, '[^\t-\r\x85\pZ]')) AS with_name,
       count(*) FILTER (regexp_matches(address, '[^\t-\r\x85\pZ]')) AS with_address,
       count(phone) AS with_phone, count(website) AS with_website
FROM (SELECT * REPLACE (coalesce(category, '') AS category) FROM places)
GROUP BY GROUPING SETS ((source, category), (source))
