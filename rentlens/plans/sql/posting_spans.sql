-- First and last crawl of each posting in the feed, with its place in the merged store.
SELECT i.Posting_id, p.City AS city, replace(replace(p.District, 'Quận', ''), 'Huyện', '') AS district,
       min(i.crawled_at) AS first_at, max(i.crawled_at) AS last_at,
       i.Posting_id NOT IN (SELECT Posting_id FROM listing_store WHERE Posting_id IS NOT NULL) AS appeared,
       max(i.crawled_at) < (SELECT max(crawled_at) FROM listing_items) - INTERVAL 720 HOUR AS ended
FROM listing_items i JOIN store_snapshot p ON i.Posting_id = p.Posting_id
GROUP BY i.Posting_id, p.City, p.District
