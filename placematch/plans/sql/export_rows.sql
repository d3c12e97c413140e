-- The bulk export in the raw place layout.
WITH shaped AS (
    SELECT *, $$(?s)'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*"$$ AS quoted,
           regexp_replace(regexp_replace(fsq_category_labels, quoted, '""', 'g'), '\s', '', 'g')
               AS shape,
           [regexp_replace(label[2:-2], $$\\(['"\\])$$, '\1', 'g')
               FOR label IN regexp_extract_all(fsq_category_labels, quoted)] AS labels,
           [if(regexp_full_match(cell, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *'),
               try_cast(cell AS DOUBLE), NULL) FOR cell IN [latitude, longitude]] AS point
    FROM fsq_export
)
SELECT nullif(fsq_id, '') AS id, nullif(name, '') AS name, point[1] AS lat, point[2] AS lng,
       coalesce(address, '') AS formatted_address,
       CASE WHEN regexp_full_match(
                shape, '\[(""(,"")*)?\]|\[\[(""(,"")*)?\](,\[(""(,"")*)?\])*\]')
            THEN coalesce(array_to_string(labels, ', '), '')
            ELSE coalesce(nullif(fsq_category_labels, ''), 'nan') END AS categories,
       coalesce(website, '') AS website, coalesce(tel, '') AS phone
FROM shaped
