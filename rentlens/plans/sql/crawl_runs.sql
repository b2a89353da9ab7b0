-- Crawl runs separated by more than 30 idle minutes.
WITH o AS (
    SELECT crawl_seq, crawled_at, Posting_id,
           CASE WHEN lag(crawled_at) OVER w IS NULL
                  OR epoch_us(crawled_at) - epoch_us(lag(crawled_at) OVER w) > 1800000000 THEN 1 ELSE 0 END AS s
    FROM distinct_items WINDOW w AS (ORDER BY crawled_at, crawl_seq)
), r AS (
    SELECT *, sum(s) OVER (ORDER BY crawled_at, crawl_seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run_no
    FROM o
)
SELECT CAST(run_no AS INTEGER) AS run_no, min(crawled_at) AS started_at, max(crawled_at) AS ended_at,
       count(*) AS n_items, count(DISTINCT Posting_id) AS n_postings
FROM r GROUP BY run_no
