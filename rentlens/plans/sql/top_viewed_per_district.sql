-- Three most viewed posts per city and district.
WITH v AS (
    SELECT c.city, c.district, p.post_id, p.views
    FROM post_table p JOIN clean_listings c ON p.post_id = c.post_id
    WHERE p.views IS NOT NULL AND p.post_id IS NOT NULL
), r AS (
    SELECT *, row_number() OVER (PARTITION BY city, district ORDER BY views DESC, post_id) AS rank FROM v
)
SELECT city, district, CAST(rank AS INTEGER) AS rank, post_id, views FROM r WHERE rank <= 3
