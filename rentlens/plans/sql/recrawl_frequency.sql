-- Crawl count, first and last crawl and mean gap in hours per posting.
SELECT Posting_id, count(*) AS n_crawls, min(crawled_at) AS first_crawled_at,
       max(crawled_at) AS last_crawled_at,
       CASE WHEN count(*) > 1 THEN
           (epoch_us(max(crawled_at)) - epoch_us(min(crawled_at))) / 3600000000.0 / (count(*) - 1) END AS mean_gap_hours
FROM distinct_items WHERE Posting_id IS NOT NULL
GROUP BY Posting_id
