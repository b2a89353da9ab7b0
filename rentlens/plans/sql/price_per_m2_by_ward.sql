-- Mean rent per square metre per ward.
SELECT city, district, ward, count(*) AS n, avg(rental_price / room_area) AS avg_price_per_m2
FROM clean_listings WHERE rental_price IS NOT NULL AND room_area > 0
GROUP BY city, district, ward
