-- Index pages whose page parameter is in 2..40.
WITH p AS (
    SELECT page_id, url, fetched_at,
           regexp_extract(regexp_replace(url, '#.*$', ''), '\?(.*)$', 1) AS q
    FROM index_pages
), n AS (
    SELECT page_id, url, fetched_at,
           CASE WHEN regexp_matches(q, '(^|&)page=[+-]?[0-9]+(&|$)')
                THEN TRY_CAST(regexp_extract(q, '(^|&)page=([^&]*)', 2) AS INTEGER) END AS page_no
    FROM p
)
SELECT page_id, page_no, url, fetched_at FROM n WHERE page_no BETWEEN 2 AND 40
