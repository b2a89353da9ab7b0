-- Rent statistics per city and district; median at position ceil(n/2).
WITH r AS (
    SELECT city, district, rental_price,
           row_number() OVER (PARTITION BY city, district ORDER BY rental_price) AS pos,
           count(rental_price) OVER (PARTITION BY city, district) AS n
    FROM clean_listings WHERE rental_price IS NOT NULL
), med AS (
    SELECT city, district, rental_price AS median_price FROM r WHERE pos = CAST(ceil(n / 2.0) AS BIGINT)
)
SELECT c.city, c.district, count(*) AS n_posts, count(c.rental_price) AS n_priced,
       min(c.rental_price) AS min_price, max(c.rental_price) AS max_price,
       avg(c.rental_price) AS avg_price, any_value(m.median_price) AS median_price
FROM clean_listings c
LEFT JOIN med m ON c.city IS NOT DISTINCT FROM m.city AND c.district IS NOT DISTINCT FROM m.district
GROUP BY c.city, c.district
