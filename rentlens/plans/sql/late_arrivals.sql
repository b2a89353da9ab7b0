-- Items crawled before the latest crawl time of the items that arrived earlier.
WITH m AS (
    SELECT crawl_seq, crawled_at,
           max(crawled_at) OVER (ORDER BY crawl_seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mx
    FROM distinct_items
)
SELECT crawl_seq, crawled_at, CAST(floor((epoch_us(mx) - epoch_us(crawled_at)) / 1000000) AS BIGINT) AS lag_seconds
FROM m WHERE crawled_at < mx
