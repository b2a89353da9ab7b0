-- Eight-column post table over clean_listings and house_table.
SELECT l.post_id,
       CASE WHEN regexp_matches(regexp_replace(l.views,
                '^[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'),
                '^[+-]?[0-9]+$')
            THEN TRY_CAST(regexp_replace(l.views,
                '^[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS INTEGER)
       END AS views,
       l.type_listing, l.rental_price, l.title, l.poster,
       coalesce(array_to_string(list_filter(l.content, lambda x: x IS NOT NULL), ' '), '') AS content,
       h.house_id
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
