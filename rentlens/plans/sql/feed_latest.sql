-- Latest item per Posting_id in the feed alone, with its first sighting.
SELECT Posting_id, Title, Address, City, District, Ward, Street, Rental_price,
       Room_area, Bedrooms, Toilets, poster, Posting_date, Type_of_listing, "View",
       "Describe", crawl_seq, first_seq
FROM (
    SELECT *, row_number() OVER (PARTITION BY Posting_id ORDER BY crawl_seq DESC) AS rn,
           min(crawl_seq) OVER (PARTITION BY Posting_id) AS first_seq
    FROM listing_items
) WHERE rn = 1
