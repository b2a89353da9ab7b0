-- Counts, mean rent and mean views per listing type.
SELECT type_listing, count(*) AS n_posts, count(rental_price) AS n_priced,
       avg(rental_price) AS avg_price, avg(views) AS avg_views
FROM post_table GROUP BY type_listing
