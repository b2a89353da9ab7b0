-- Key values that repeat or contain NULL in the four tables.
SELECT 'house' AS table_name, coalesce(house_id, 'NULL') AS key_value, count(*) AS n
FROM house_table GROUP BY house_id HAVING count(*) > 1 OR house_id IS NULL
UNION ALL
SELECT 'post', coalesce(post_id, 'NULL'), count(*)
FROM post_table GROUP BY post_id HAVING count(*) > 1 OR post_id IS NULL
UNION ALL
SELECT 'amenity', coalesce(amenity_id, 'NULL'), count(*)
FROM amenity_table GROUP BY amenity_id HAVING count(*) > 1 OR amenity_id IS NULL
UNION ALL
SELECT 'post_amenity', coalesce(post_id, 'NULL') || '|' || coalesce(amenity_id, 'NULL'), count(*)
FROM post_amenity_table GROUP BY post_id, amenity_id
HAVING count(*) > 1 OR post_id IS NULL OR amenity_id IS NULL
