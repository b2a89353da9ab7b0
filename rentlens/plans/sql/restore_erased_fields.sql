-- Each missing field of a document takes the posting's latest value of that field.
WITH s AS (
    SELECT Posting_id, crawl_seq, "Title", "Address", "City", "District", "Ward", "Street", "Rental_price", "Room_area", "Bedrooms", "Toilets", "poster", "Posting_date", "Type_of_listing", "View", "Describe" FROM listing_store
    UNION ALL
    SELECT Posting_id, crawl_seq, "Title", "Address", "City", "District", "Ward", "Street", "Rental_price", "Room_area", "Bedrooms", "Toilets", "poster", "Posting_date", "Type_of_listing", "View", "Describe" FROM listing_items
), latest AS (
    SELECT Posting_id,
           arg_max("Title", crawl_seq) FILTER ("Title" IS NOT NULL) AS "Title",
           arg_max("Address", crawl_seq) FILTER ("Address" IS NOT NULL) AS "Address",
           arg_max("City", crawl_seq) FILTER ("City" IS NOT NULL) AS "City",
           arg_max("District", crawl_seq) FILTER ("District" IS NOT NULL) AS "District",
           arg_max("Ward", crawl_seq) FILTER ("Ward" IS NOT NULL) AS "Ward",
           arg_max("Street", crawl_seq) FILTER ("Street" IS NOT NULL) AS "Street",
           arg_max("Rental_price", crawl_seq) FILTER ("Rental_price" IS NOT NULL) AS "Rental_price",
           arg_max("Room_area", crawl_seq) FILTER ("Room_area" IS NOT NULL) AS "Room_area",
           arg_max("Bedrooms", crawl_seq) FILTER ("Bedrooms" IS NOT NULL) AS "Bedrooms",
           arg_max("Toilets", crawl_seq) FILTER ("Toilets" IS NOT NULL) AS "Toilets",
           arg_max("poster", crawl_seq) FILTER ("poster" IS NOT NULL) AS "poster",
           arg_max("Posting_date", crawl_seq) FILTER ("Posting_date" IS NOT NULL) AS "Posting_date",
           arg_max("Type_of_listing", crawl_seq) FILTER ("Type_of_listing" IS NOT NULL) AS "Type_of_listing",
           arg_max("View", crawl_seq) FILTER ("View" IS NOT NULL) AS "View",
           arg_max("Describe", crawl_seq) FILTER (len("Describe") > 0) AS "Describe"
    FROM s WHERE Posting_id IS NOT NULL GROUP BY Posting_id
)
SELECT d.doc_id, d.Posting_id,
       CASE WHEN d."Title" IS NULL AND l."Title" IS NOT NULL THEN l."Title" ELSE d."Title" END AS "Title",
       CASE WHEN d."Address" IS NULL AND l."Address" IS NOT NULL THEN l."Address" ELSE d."Address" END AS "Address",
       CASE WHEN d."City" IS NULL AND l."City" IS NOT NULL THEN l."City" ELSE d."City" END AS "City",
       CASE WHEN d."District" IS NULL AND l."District" IS NOT NULL THEN l."District" ELSE d."District" END AS "District",
       CASE WHEN d."Ward" IS NULL AND l."Ward" IS NOT NULL THEN l."Ward" ELSE d."Ward" END AS "Ward",
       CASE WHEN d."Street" IS NULL AND l."Street" IS NOT NULL THEN l."Street" ELSE d."Street" END AS "Street",
       CASE WHEN d."Rental_price" IS NULL AND l."Rental_price" IS NOT NULL THEN l."Rental_price" ELSE d."Rental_price" END AS "Rental_price",
       CASE WHEN d."Room_area" IS NULL AND l."Room_area" IS NOT NULL THEN l."Room_area" ELSE d."Room_area" END AS "Room_area",
       CASE WHEN d."Bedrooms" IS NULL AND l."Bedrooms" IS NOT NULL THEN l."Bedrooms" ELSE d."Bedrooms" END AS "Bedrooms",
       CASE WHEN d."Toilets" IS NULL AND l."Toilets" IS NOT NULL THEN l."Toilets" ELSE d."Toilets" END AS "Toilets",
       CASE WHEN d."poster" IS NULL AND l."poster" IS NOT NULL THEN l."poster" ELSE d."poster" END AS "poster",
       CASE WHEN d."Posting_date" IS NULL AND l."Posting_date" IS NOT NULL THEN l."Posting_date" ELSE d."Posting_date" END AS "Posting_date",
       CASE WHEN d."Type_of_listing" IS NULL AND l."Type_of_listing" IS NOT NULL THEN l."Type_of_listing" ELSE d."Type_of_listing" END AS "Type_of_listing",
       CASE WHEN d."View" IS NULL AND l."View" IS NOT NULL THEN l."View" ELSE d."View" END AS "View",
       CASE WHEN len(d."Describe") = 0 AND len(l."Describe") > 0 THEN l."Describe" ELSE d."Describe" END AS "Describe",
       d.crawl_seq, d.first_seq,
       list_filter([CASE WHEN d."Address" IS NULL AND l."Address" IS NOT NULL THEN 'Address' END,
                    CASE WHEN d."Bedrooms" IS NULL AND l."Bedrooms" IS NOT NULL THEN 'Bedrooms' END,
                    CASE WHEN d."City" IS NULL AND l."City" IS NOT NULL THEN 'City' END,
                    CASE WHEN len(d."Describe") = 0 AND len(l."Describe") > 0 THEN 'Describe' END,
                    CASE WHEN d."District" IS NULL AND l."District" IS NOT NULL THEN 'District' END,
                    CASE WHEN d."Posting_date" IS NULL AND l."Posting_date" IS NOT NULL THEN 'Posting_date' END,
                    CASE WHEN d."Rental_price" IS NULL AND l."Rental_price" IS NOT NULL THEN 'Rental_price' END,
                    CASE WHEN d."Room_area" IS NULL AND l."Room_area" IS NOT NULL THEN 'Room_area' END,
                    CASE WHEN d."Street" IS NULL AND l."Street" IS NOT NULL THEN 'Street' END,
                    CASE WHEN d."Title" IS NULL AND l."Title" IS NOT NULL THEN 'Title' END,
                    CASE WHEN d."Toilets" IS NULL AND l."Toilets" IS NOT NULL THEN 'Toilets' END,
                    CASE WHEN d."Type_of_listing" IS NULL AND l."Type_of_listing" IS NOT NULL THEN 'Type_of_listing' END,
                    CASE WHEN d."View" IS NULL AND l."View" IS NOT NULL THEN 'View' END,
                    CASE WHEN d."Ward" IS NULL AND l."Ward" IS NOT NULL THEN 'Ward' END,
                    CASE WHEN d."poster" IS NULL AND l."poster" IS NOT NULL THEN 'poster' END], lambda x: x IS NOT NULL) AS restored
FROM store_snapshot d LEFT JOIN latest l ON d.Posting_id = l.Posting_id
