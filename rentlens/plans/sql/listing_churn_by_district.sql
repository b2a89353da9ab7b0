-- Postings that appeared and disappeared per city, district and UTC month.
WITH events AS (
    SELECT city, district, strftime(first_at, '%Y-%m') AS month, 1 AS come, 0 AS gone FROM posting_spans WHERE appeared
    UNION ALL
    SELECT city, district, strftime(last_at, '%Y-%m'), 0, 1 FROM posting_spans WHERE ended
)
SELECT city, district, month, CAST(sum(come) AS BIGINT) AS n_appeared, CAST(sum(gone) AS BIGINT) AS n_disappeared
FROM events GROUP BY city, district, month
