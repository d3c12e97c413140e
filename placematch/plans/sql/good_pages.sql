-- Every landed page with its parsed body, which is null unless the page is good.
SELECT *, CASE WHEN http_status = 200 AND json_type(try_cast(body AS JSON)) = 'OBJECT'
               THEN try_cast(body AS JSON) END AS doc
FROM fsq_pages
