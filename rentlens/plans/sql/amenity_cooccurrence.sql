-- Posts per pair of amenities tagged together.
SELECT a.amenity_name AS amenity_a, b.amenity_name AS amenity_b, count(DISTINCT a.post_id) AS n_posts
FROM post_amenity_table a JOIN post_amenity_table b
  ON a.post_id = b.post_id AND a.amenity_name < b.amenity_name
GROUP BY 1, 2
