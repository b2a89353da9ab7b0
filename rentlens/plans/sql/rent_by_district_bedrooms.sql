-- Mean rent by district and bedroom count.
SELECT city, district,
       avg(rental_price) FILTER (WHERE num_bedrooms = 1) AS beds_1,
       avg(rental_price) FILTER (WHERE num_bedrooms = 2) AS beds_2,
       avg(rental_price) FILTER (WHERE num_bedrooms = 3) AS beds_3,
       avg(rental_price) FILTER (WHERE num_bedrooms = 4) AS beds_4,
       avg(rental_price) FILTER (WHERE num_bedrooms >= 5) AS beds_5_plus
FROM clean_listings GROUP BY city, district
