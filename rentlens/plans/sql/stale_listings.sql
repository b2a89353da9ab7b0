-- Stored postings without an item in the last 30 days of the feed.
WITH last AS (
    SELECT Posting_id, max(crawled_at) AS last_crawled_at FROM listing_items
    WHERE Posting_id IS NOT NULL GROUP BY Posting_id
), t AS (SELECT max(crawled_at) - INTERVAL 30 DAY AS cutoff FROM listing_items)
SELECT s.Posting_id, l.last_crawled_at, s.crawl_seq
FROM store_snapshot s LEFT JOIN last l USING (Posting_id), t
WHERE s.Posting_id IS NOT NULL AND (l.last_crawled_at IS NULL OR l.last_crawled_at < t.cutoff)
