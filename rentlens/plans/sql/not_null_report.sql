-- NULL counts per column of the four tables.
WITH h AS (SELECT * FROM house_table), p AS (SELECT * FROM post_table),
     a AS (SELECT * FROM amenity_table), pa AS (SELECT * FROM post_amenity_table)
SELECT 'house' AS table_name, unnest(['house_id','address','num_bedrooms','num_toilets','room_area','city','district','ward','street']) AS column_name,
       (SELECT count(*) FROM h) AS n_rows,
       unnest([(SELECT count(*) - count(house_id) FROM h), (SELECT count(*) - count(address) FROM h),
               (SELECT count(*) - count(num_bedrooms) FROM h), (SELECT count(*) - count(num_toilets) FROM h),
               (SELECT count(*) - count(room_area) FROM h), (SELECT count(*) - count(city) FROM h),
               (SELECT count(*) - count(district) FROM h), (SELECT count(*) - count(ward) FROM h),
               (SELECT count(*) - count(street) FROM h)]) AS n_null
UNION ALL
SELECT 'post', unnest(['post_id','views','type_listing','rental_price','title','poster','content','house_id']),
       (SELECT count(*) FROM p),
       unnest([(SELECT count(*) - count(post_id) FROM p), (SELECT count(*) - count(views) FROM p),
               (SELECT count(*) - count(type_listing) FROM p), (SELECT count(*) - count(rental_price) FROM p),
               (SELECT count(*) - count(title) FROM p), (SELECT count(*) - count(poster) FROM p),
               (SELECT count(*) - count(content) FROM p), (SELECT count(*) - count(house_id) FROM p)])
UNION ALL
SELECT 'amenity', unnest(['amenity_id','amenity_name','amenity_category']), (SELECT count(*) FROM a),
       unnest([(SELECT count(*) - count(amenity_id) FROM a), (SELECT count(*) - count(amenity_name) FROM a),
               (SELECT count(*) - count(amenity_category) FROM a)])
UNION ALL
SELECT 'post_amenity', unnest(['post_id','amenity_id','amenity_name']), (SELECT count(*) FROM pa),
       unnest([(SELECT count(*) - count(post_id) FROM pa), (SELECT count(*) - count(amenity_id) FROM pa),
               (SELECT count(*) - count(amenity_name) FROM pa)])
