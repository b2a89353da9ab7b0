-- Documents of the merged store whose page is gone, without a later item.
SELECT s.*, e.expired_at AS ended_at
FROM store_snapshot s JOIN expired_postings e ON s.Posting_id = e.Posting_id
WHERE NOT EXISTS (SELECT 1 FROM listing_items i WHERE i.Posting_id = s.Posting_id AND i.crawled_at > e.expired_at)
