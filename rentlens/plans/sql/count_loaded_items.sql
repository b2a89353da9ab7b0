-- Distinct feed items and distinct Posting_id keys over store and feed.
SELECT (SELECT count(DISTINCT crawl_seq) FROM listing_items) AS n_items,
       (SELECT count(*) FROM (SELECT Posting_id FROM listing_store
                              UNION SELECT Posting_id FROM listing_items)) AS n_documents
