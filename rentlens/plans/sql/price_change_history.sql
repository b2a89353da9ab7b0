-- Changes of monthly price per posting across its states.
WITH p AS (
    SELECT Posting_id, crawl_seq, crawled_at, is_item,
           CAST(TRY_CAST(nullif(regexp_extract(Rental_price, '[0-9]+', 0), '') AS INTEGER) AS BIGINT) * 1000000 AS price,
           CAST(TRY_CAST(nullif(regexp_extract(prev.Rental_price, '[0-9]+', 0), '') AS INTEGER) AS BIGINT) * 1000000 AS old_price,
           prev IS NOT NULL AS has_prev
    FROM states WHERE Posting_id IS NOT NULL
)
SELECT Posting_id, crawl_seq, crawled_at, old_price, price AS new_price
FROM p WHERE is_item AND has_prev AND price IS DISTINCT FROM old_price
