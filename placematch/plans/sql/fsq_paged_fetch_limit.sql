-- uses: good_pages
WITH attempts AS (
    SELECT DISTINCT ON (run_id, page_no) run_id, page_no, doc,
           coalesce(json_array_length(doc, '$.results'), 0) AS results
    FROM good_pages ORDER BY fetched_at DESC, page_id DESC
),
judged AS (
    SELECT *, CASE WHEN doc IS NULL THEN 'error'
                   WHEN sum(results) OVER (PARTITION BY run_id ORDER BY page_no) >= 50 THEN 'limit'
                   WHEN coalesce(doc ->> '$.context.next_cursor', '') = '' THEN 'end' END AS reason
    FROM attempts
)
SELECT run_id, count(doc) AS pages, sum(results)::BIGINT AS results,
       coalesce(max(reason), 'incomplete') AS stop_reason
FROM (
    SELECT * FROM judged
    QUALIFY count(reason) OVER (
        PARTITION BY run_id ORDER BY page_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) = 0
) GROUP BY run_id
