-- House dimension over clean_listings: distinct attribute combinations,
-- numbered densely by their listings' smallest (first_seq, post_id).
WITH g AS (
    SELECT address, num_bedrooms, num_toilets, room_area, city, district, ward, street,
           min(first_seq) AS s
    FROM clean_listings
    GROUP BY ALL
)
SELECT 'H' || CAST(99 + row_number() OVER (ORDER BY s) AS VARCHAR) AS house_id,
       address, num_bedrooms, num_toilets, room_area, city, district, ward, street
FROM g
