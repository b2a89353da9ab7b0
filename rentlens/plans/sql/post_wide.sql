-- Wide post table: clean listing columns, house id and joined description.
SELECT l.address, l.num_bedrooms, l.num_toilets, l.room_area, l.city, l.district, l.ward, l.street,
       l.post_id, l.title, l.rental_price, l.poster, l.publish_date, l.type_listing, l.views, l.content,
       h.house_id,
       coalesce(array_to_string(list_filter(l.content, lambda x: x IS NOT NULL), ' '), '') AS content_str
FROM clean_listings l
LEFT JOIN house_table h
  ON  l.address IS NOT DISTINCT FROM h.address
  AND l.num_bedrooms IS NOT DISTINCT FROM h.num_bedrooms
  AND l.num_toilets IS NOT DISTINCT FROM h.num_toilets
  AND l.room_area IS NOT DISTINCT FROM h.room_area
  AND l.city IS NOT DISTINCT FROM h.city
  AND l.district IS NOT DISTINCT FROM h.district
  AND l.ward IS NOT DISTINCT FROM h.ward
  AND l.street IS NOT DISTINCT FROM h.street
