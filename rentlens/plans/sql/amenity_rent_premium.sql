-- Geometric mean of rents relative to their district's median, with and without each amenity.
WITH used AS (
    SELECT c.post_id, ln(c.rental_price / s.median_price) AS r
    FROM clean_listings c JOIN rent_stats_by_district s
      ON c.city IS NOT DISTINCT FROM s.city AND c.district IS NOT DISTINCT FROM s.district
    WHERE c.post_id IS NOT NULL AND c.rental_price > 0 AND s.median_price > 0
), flagged AS (
    SELECT a.amenity_name, u.r, pa.post_id IS NOT NULL AS mentioned
    FROM used u CROSS JOIN amenity_table a
    LEFT JOIN post_amenity_table pa ON pa.post_id = u.post_id AND pa.amenity_name = a.amenity_name
), means AS (
    SELECT a.amenity_name, count(r) FILTER (mentioned) AS n_with, count(r) FILTER (NOT mentioned) AS n_without,
           exp(avg(r) FILTER (mentioned)) AS rent_with, exp(avg(r) FILTER (NOT mentioned)) AS rent_without
    FROM amenity_table a LEFT JOIN flagged f ON a.amenity_name = f.amenity_name GROUP BY a.amenity_name
)
SELECT *, rent_with / rent_without AS premium FROM means
