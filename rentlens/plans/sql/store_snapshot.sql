-- The document store after merging the feed: latest row per Posting_id
-- (NULL ids form one key), creation order kept, new keys get fresh ids.
WITH merged AS (
    SELECT doc_id, Posting_id, Title, Address, City, District, Ward, Street,
           Rental_price, Room_area, Bedrooms, Toilets, poster, Posting_date,
           Type_of_listing, "View", "Describe", crawl_seq, first_seq
    FROM listing_store
    UNION ALL
    SELECT NULL, Posting_id, Title, Address, City, District, Ward, Street,
           Rental_price, Room_area, Bedrooms, Toilets, poster, Posting_date,
           Type_of_listing, "View", "Describe", crawl_seq, crawl_seq
    FROM listing_items
),
ranked AS (
    SELECT *,
           row_number() OVER (PARTITION BY Posting_id ORDER BY crawl_seq DESC) AS rn,
           min(first_seq) OVER (PARTITION BY Posting_id) AS fs,
           max(doc_id) OVER (PARTITION BY Posting_id) AS did
    FROM merged
)
SELECT coalesce(did, '00000000' || lpad(lower(hex(fs)), 16, '0')) AS doc_id,
       Posting_id, Title, Address, City, District, Ward, Street, Rental_price,
       Room_area, Bedrooms, Toilets, poster, Posting_date, Type_of_listing, "View",
       "Describe", crawl_seq, fs AS first_seq
FROM ranked
WHERE rn = 1
