-- Hourly volume; items more than six hours older than the latest earlier arrival are dropped.
WITH m AS (
    SELECT crawl_seq, crawled_at, Posting_id,
           max(crawled_at) OVER (ORDER BY crawl_seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mx
    FROM distinct_items
), f AS (
    SELECT *, (mx IS NULL OR crawled_at >= mx - INTERVAL 6 HOUR) AS kept FROM m
)
SELECT date_trunc('hour', crawled_at) AS window_start,
       count(*) FILTER (WHERE kept) AS n_items,
       count(DISTINCT Posting_id) FILTER (WHERE kept) AS n_postings,
       count(*) FILTER (WHERE NOT kept) AS n_dropped
FROM f GROUP BY 1
