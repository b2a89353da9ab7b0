-- The 100 most active posters.
WITH p AS (
    SELECT poster, count(*) AS n_posts, count(DISTINCT house_id) AS n_houses
    FROM post_table GROUP BY poster
)
SELECT CAST(row_number() OVER (ORDER BY n_posts DESC, poster) AS INTEGER) AS rank, poster, n_posts, n_houses
FROM p ORDER BY n_posts DESC, poster LIMIT 100
