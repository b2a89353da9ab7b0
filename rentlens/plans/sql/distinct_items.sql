-- The feed with repeated deliveries (same crawl_seq) counted once.
SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY crawl_seq) AS _copy FROM listing_items
) WHERE _copy = 1
