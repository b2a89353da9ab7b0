-- Postings first seen per UTC day, and those unknown to the store.
WITH f AS (
    SELECT Posting_id, arg_min(crawled_at, crawl_seq) AS t FROM listing_items
    WHERE Posting_id IS NOT NULL GROUP BY Posting_id
)
SELECT CAST(timezone('UTC', t) AS DATE) AS day, count(*) AS n_first_seen,
       count(*) FILTER (WHERE Posting_id NOT IN (SELECT Posting_id FROM listing_store WHERE Posting_id IS NOT NULL)) AS n_new
FROM f GROUP BY 1
