-- Per raw field: distinct items, NULLs and blank values.
WITH ws AS (SELECT '[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]' AS c),
u AS (
    SELECT unnest([
        {'field': 'Posting_id', 'v': "Posting_id"},
        {'field': 'Title', 'v': "Title"},
        {'field': 'Address', 'v': "Address"},
        {'field': 'City', 'v': "City"},
        {'field': 'District', 'v': "District"},
        {'field': 'Ward', 'v': "Ward"},
        {'field': 'Street', 'v': "Street"},
        {'field': 'Rental_price', 'v': "Rental_price"},
        {'field': 'Room_area', 'v': "Room_area"},
        {'field': 'Bedrooms', 'v': "Bedrooms"},
        {'field': 'Toilets', 'v': "Toilets"},
        {'field': 'poster', 'v': "poster"},
        {'field': 'Posting_date', 'v': "Posting_date"},
        {'field': 'Type_of_listing', 'v': "Type_of_listing"},
        {'field': 'View', 'v': "View"}
    ], recursive := true)
    FROM distinct_items
)
SELECT field, (SELECT count(*) FROM distinct_items) AS n_rows,
       count(*) FILTER (WHERE v IS NULL) AS n_null,
       count(*) FILTER (WHERE v IS NOT NULL AND regexp_matches(v, '^' || (SELECT c FROM ws) || '*$')) AS n_blank
FROM u GROUP BY field
UNION ALL
SELECT 'Describe', count(*),
       count(*) FILTER (WHERE "Describe" IS NULL),
       count(*) FILTER (WHERE "Describe" IS NOT NULL AND len(list_filter("Describe",
           lambda x: x IS NOT NULL AND NOT regexp_matches(x, '^[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*$'))) = 0)
FROM distinct_items
