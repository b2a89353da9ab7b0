-- Known postings whose latest detail fetch answered 404.
WITH p AS (
    SELECT nullif(regexp_extract(regexp_extract(url, '^[^?#]*', 0), '([0-9]+)\.html$', 1), '') AS Posting_id,
           page_id, fetched_at, status
    FROM detail_pages
), l AS (
    SELECT Posting_id, arg_max(status, (fetched_at, page_id)) AS status,
           arg_max(fetched_at, (fetched_at, page_id)) AS expired_at, count(*) AS n_fetches
    FROM p WHERE Posting_id IS NOT NULL GROUP BY Posting_id
)
SELECT Posting_id, expired_at, n_fetches FROM l
WHERE status = 404 AND Posting_id IN (SELECT Posting_id FROM listing_store UNION SELECT Posting_id FROM listing_items)
