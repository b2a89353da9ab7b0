-- The cleaning chain over the merged store snapshot.
WITH merged AS (
    SELECT Posting_id, Title, Address, City, District, Ward, Street, Rental_price,
           Room_area, Bedrooms, Toilets, poster, Posting_date, Type_of_listing, "View",
           "Describe", crawl_seq, first_seq
    FROM listing_store
    UNION ALL
    SELECT Posting_id, Title, Address, City, District, Ward, Street, Rental_price,
           Room_area, Bedrooms, Toilets, poster, Posting_date, Type_of_listing, "View",
           "Describe", crawl_seq, crawl_seq
    FROM listing_items
),
snap AS (
    SELECT *, min(first_seq) OVER (PARTITION BY Posting_id) AS fs,
           row_number() OVER (PARTITION BY Posting_id ORDER BY crawl_seq DESC) AS rn
    FROM merged
),
kept AS (
    SELECT Posting_id AS post_id, Title AS title, Address AS address,
           replace(coalesce(Street, split_part(Address, ',', 1)), 'Đường', '') AS street,
           replace(replace(Ward, 'Phường', ''), 'Xã', '') AS ward,
           replace(replace(District, 'Quận', ''), 'Huyện', '') AS district,
           City AS city,
           CAST(TRY_CAST(nullif(regexp_extract(Rental_price, '[0-9]+', 0), '') AS INTEGER) AS BIGINT) * 1000000 AS rental_price,
           TRY_CAST(nullif(regexp_extract(Room_area, '[0-9]+', 0), '') AS INTEGER) AS room_area,
           TRY_CAST(nullif(regexp_extract(Bedrooms, '[0-9]+', 0), '') AS INTEGER) AS nb,
           TRY_CAST(nullif(regexp_extract(Toilets, '[0-9]+', 0), '') AS INTEGER) AS nt,
           poster, Posting_date AS publish_date, Type_of_listing AS type_listing,
           "View" AS views, "Describe" AS content, fs AS first_seq
    FROM snap
    WHERE rn = 1 AND District IS NOT NULL AND Ward IS NOT NULL AND poster IS NOT NULL
),
filled AS (
    SELECT *,
           last_value(nb IGNORE NULLS) OVER w AS num_bedrooms,
           last_value(nt IGNORE NULLS) OVER w AS num_toilets
    FROM kept
    WINDOW w AS (ORDER BY first_seq, post_id NULLS FIRST
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT post_id, title, address,
       CASE WHEN street IS NULL THEN NULL ELSE array_to_string(list_transform(
           string_split(regexp_replace(regexp_replace(street,
               '[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g'),
               '^ | $', '', 'g'), ' '),
           lambda w: upper(substring(w, 1, 1)) || lower(substring(w, 2))), ' ') END AS street,
       ward, district, city, rental_price, room_area, num_bedrooms, num_toilets,
       poster, publish_date, type_listing, views, content, first_seq
FROM filled
