-- Amenity mentions per city and district with their share of the district's posts.
WITH d AS (
    SELECT city, district, count(*) AS n_district_posts FROM clean_listings
    WHERE post_id IS NOT NULL GROUP BY city, district
), t AS (
    SELECT c.city, c.district, p.amenity_name, count(DISTINCT p.post_id) AS n_posts
    FROM post_amenity_table p JOIN clean_listings c ON p.post_id = c.post_id
    GROUP BY 1, 2, 3
)
SELECT t.city, t.district, t.amenity_name, t.n_posts, d.n_district_posts,
       t.n_posts / d.n_district_posts AS share
FROM t JOIN d ON t.city IS NOT DISTINCT FROM d.city AND t.district IS NOT DISTINCT FROM d.district
