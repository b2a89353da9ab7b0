-- Every state of every posting: its store document, then each distinct item,
-- with the same posting's previous state.
WITH s AS (
    SELECT Posting_id, Title, Address, City, District, Ward, Street, Rental_price,
           Room_area, Bedrooms, Toilets, poster, Posting_date, Type_of_listing, "View",
           "Describe", crawl_seq, CAST(NULL AS TIMESTAMPTZ) AS crawled_at, false AS is_item
    FROM listing_store
    UNION ALL
    SELECT Posting_id, Title, Address, City, District, Ward, Street, Rental_price,
           Room_area, Bedrooms, Toilets, poster, Posting_date, Type_of_listing, "View",
           "Describe", crawl_seq, crawled_at, true
    FROM distinct_items
)
SELECT *, lag(struct_pack(Posting_id, Title, Address, City, District, Ward, Street, Rental_price,
                          Room_area, Bedrooms, Toilets, poster, Posting_date, Type_of_listing,
                          "View", "Describe", crawl_seq))
          OVER (PARTITION BY Posting_id ORDER BY crawl_seq) AS prev
FROM s
