-- Posts per amenity, amenities without posts included.
SELECT a.amenity_id, a.amenity_name, a.amenity_category,
       CAST(count(DISTINCT p.post_id) AS BIGINT) AS n_posts
FROM amenity_table a LEFT JOIN post_amenity_table p USING (amenity_id)
GROUP BY ALL
