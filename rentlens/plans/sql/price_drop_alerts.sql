-- Price changes, read with units and decimals, where the rent fell by at least a fifth.
WITH n AS (
    SELECT Posting_id, crawl_seq, crawled_at, is_item, prev IS NOT NULL AS has_prev,
           regexp_extract(lower(Rental_price), '([0-9][0-9.,]*)\s*(nghìn|triệu|tỷ)', 1) AS a,
           regexp_extract(lower(Rental_price), '([0-9][0-9.,]*)\s*(nghìn|triệu|tỷ)', 2) AS a_unit,
           regexp_extract(lower(prev.Rental_price), '([0-9][0-9.,]*)\s*(nghìn|triệu|tỷ)', 1) AS b,
           regexp_extract(lower(prev.Rental_price), '([0-9][0-9.,]*)\s*(nghìn|triệu|tỷ)', 2) AS b_unit
    FROM states WHERE Posting_id IS NOT NULL
), p AS (
    SELECT *,
           CAST(round(TRY_CAST(CASE WHEN regexp_matches(a, '^[0-9]{1,3}([.,][0-9]{3})+$') THEN regexp_replace(a, '[.,]', '', 'g')
                ELSE replace(a, ',', '.') END AS DOUBLE)
                * CASE a_unit WHEN 'nghìn' THEN 1000 WHEN 'triệu' THEN 1000000 WHEN 'tỷ' THEN 1000000000 END) AS BIGINT) AS new_price,
           CAST(round(TRY_CAST(CASE WHEN regexp_matches(b, '^[0-9]{1,3}([.,][0-9]{3})+$') THEN regexp_replace(b, '[.,]', '', 'g')
                ELSE replace(b, ',', '.') END AS DOUBLE)
                * CASE b_unit WHEN 'nghìn' THEN 1000 WHEN 'triệu' THEN 1000000 WHEN 'tỷ' THEN 1000000000 END) AS BIGINT) AS old_price
    FROM n WHERE is_item AND has_prev
)
SELECT Posting_id, crawl_seq, crawled_at, old_price, new_price, (old_price - new_price) / old_price AS drop_share
FROM p WHERE old_price > 0 AND (old_price - new_price) / old_price >= 0.2
