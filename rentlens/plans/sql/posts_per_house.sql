-- Posts, posters and rent range per house.
SELECT h.house_id, count(p.house_id) AS n_posts,
       count(DISTINCT p.poster) AS n_posters, min(p.rental_price) AS min_price, max(p.rental_price) AS max_price
FROM house_table h LEFT JOIN post_table p ON h.house_id = p.house_id
GROUP BY h.house_id
