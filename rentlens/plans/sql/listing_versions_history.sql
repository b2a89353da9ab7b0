-- Type-2 history: one row per distinct consecutive state of each posting.
WITH v AS (
    SELECT *, (prev IS NULL
        OR Title IS DISTINCT FROM prev.Title OR Address IS DISTINCT FROM prev.Address
        OR City IS DISTINCT FROM prev.City OR District IS DISTINCT FROM prev.District
        OR Ward IS DISTINCT FROM prev.Ward OR Street IS DISTINCT FROM prev.Street
        OR Rental_price IS DISTINCT FROM prev.Rental_price OR Room_area IS DISTINCT FROM prev.Room_area
        OR Bedrooms IS DISTINCT FROM prev.Bedrooms OR Toilets IS DISTINCT FROM prev.Toilets
        OR poster IS DISTINCT FROM prev.poster OR Posting_date IS DISTINCT FROM prev.Posting_date
        OR Type_of_listing IS DISTINCT FROM prev.Type_of_listing OR "View" IS DISTINCT FROM prev."View"
        OR "Describe" IS DISTINCT FROM prev."Describe") AS starts
    FROM states WHERE Posting_id IS NOT NULL
), s AS (
    SELECT * FROM v WHERE starts
)
SELECT Posting_id,
       CAST(row_number() OVER (PARTITION BY Posting_id ORDER BY crawl_seq) AS INTEGER) AS version,
       crawl_seq AS valid_from_seq,
       lead(crawl_seq) OVER (PARTITION BY Posting_id ORDER BY crawl_seq) AS valid_to_seq,
       lead(crawl_seq) OVER (PARTITION BY Posting_id ORDER BY crawl_seq) IS NULL AS is_current,
       Title, Address, City, District, Ward, Street, Rental_price, Room_area, Bedrooms, Toilets,
       poster, Posting_date, Type_of_listing, "View", "Describe"
FROM s
