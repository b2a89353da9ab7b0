-- Rents more than ten times above or below the district median.
SELECT c.post_id, c.city, c.district, c.rental_price, s.median_price,
       CASE WHEN s.median_price <> 0 THEN c.rental_price / s.median_price END AS ratio
FROM clean_listings c JOIN rent_stats_by_district s
  ON c.city IS NOT DISTINCT FROM s.city AND c.district IS NOT DISTINCT FROM s.district
WHERE c.post_id IS NOT NULL AND c.rental_price IS NOT NULL
  AND (c.rental_price > 10 * s.median_price OR c.rental_price * 10 < s.median_price)
