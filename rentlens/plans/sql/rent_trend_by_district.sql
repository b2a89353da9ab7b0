-- Median rent per city, district and month, and of each posting's change since the month before.
WITH monthly AS (
    SELECT Posting_id, date_trunc('month', crawled_at)::DATE AS month,
           CAST(TRY_CAST(nullif(regexp_extract(arg_max(coalesce(Rental_price, ''), (crawled_at, crawl_seq)), '[0-9]+', 0), '') AS INTEGER) AS BIGINT) * 1000000 AS price
    FROM distinct_items WHERE Posting_id IS NOT NULL GROUP BY 1, 2
), r AS (
    SELECT p.City AS city, replace(replace(p.District, 'Quận', ''), 'Huyện', '') AS district,
           strftime(m.month, '%Y-%m') AS month, m.price,
           CASE WHEN m.price > 0 AND b.price > 0 THEN m.price / b.price END AS change
    FROM monthly m JOIN store_snapshot p ON m.Posting_id = p.Posting_id
    LEFT JOIN monthly b ON b.Posting_id = m.Posting_id AND b.month = m.month - INTERVAL 1 MONTH
)
SELECT city, district, month, count(*) AS n_postings, count(price) AS n_priced,
       list_sort(list(price) FILTER (price IS NOT NULL))[CAST(ceil(count(price) / 2.0) AS BIGINT)] AS median_price,
       list_sort(list(change) FILTER (change IS NOT NULL))[CAST(ceil(count(change) / 2.0) AS BIGINT)] AS like_for_like
FROM r GROUP BY city, district, month
