-- One row per tagged post and amenity.
SELECT t.post_id, a.amenity_id, a.amenity_name
FROM (SELECT post_id, unnest(amenities) AS amenity_name
      FROM tag_listing_amenities WHERE post_id IS NOT NULL) t
JOIN amenity_table a USING (amenity_name)
