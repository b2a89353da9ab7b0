-- Child keys without a parent row.
SELECT 'post_house' AS fk_name, house_id AS child_key, count(*) AS n FROM post_table
WHERE house_id IS NOT NULL AND house_id NOT IN (SELECT house_id FROM house_table WHERE house_id IS NOT NULL)
GROUP BY house_id
UNION ALL
SELECT 'post_amenity_post', post_id, count(*) FROM post_amenity_table
WHERE post_id IS NOT NULL AND post_id NOT IN (SELECT post_id FROM post_table WHERE post_id IS NOT NULL)
GROUP BY post_id
UNION ALL
SELECT 'post_amenity_amenity', amenity_id, count(*) FROM post_amenity_table
WHERE amenity_id IS NOT NULL AND amenity_id NOT IN (SELECT amenity_id FROM amenity_table WHERE amenity_id IS NOT NULL)
GROUP BY amenity_id
