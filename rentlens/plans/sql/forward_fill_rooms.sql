-- Bedroom and toilet counts of the distinct feed items, filled in arrival order.
WITH t AS (
    SELECT crawl_seq,
           TRY_CAST(nullif(regexp_extract(Bedrooms, '[0-9]+', 0), '') AS INTEGER) AS b,
           TRY_CAST(nullif(regexp_extract(Toilets, '[0-9]+', 0), '') AS INTEGER) AS w
    FROM distinct_items
)
SELECT crawl_seq,
       last_value(b IGNORE NULLS) OVER (ORDER BY crawl_seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS num_bedrooms,
       last_value(w IGNORE NULLS) OVER (ORDER BY crawl_seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS num_toilets
FROM t
