-- Names of the raw fields an item changes against its predecessor.
WITH c AS (
    SELECT Posting_id, crawl_seq, list_sort(list_filter([
        CASE WHEN "Describe" IS DISTINCT FROM prev."Describe" THEN 'Describe' END,
        CASE WHEN Address IS DISTINCT FROM prev.Address THEN 'Address' END,
        CASE WHEN Bedrooms IS DISTINCT FROM prev.Bedrooms THEN 'Bedrooms' END,
        CASE WHEN City IS DISTINCT FROM prev.City THEN 'City' END,
        CASE WHEN District IS DISTINCT FROM prev.District THEN 'District' END,
        CASE WHEN Posting_date IS DISTINCT FROM prev.Posting_date THEN 'Posting_date' END,
        CASE WHEN Posting_id IS DISTINCT FROM prev.Posting_id THEN 'Posting_id' END,
        CASE WHEN Rental_price IS DISTINCT FROM prev.Rental_price THEN 'Rental_price' END,
        CASE WHEN Room_area IS DISTINCT FROM prev.Room_area THEN 'Room_area' END,
        CASE WHEN Street IS DISTINCT FROM prev.Street THEN 'Street' END,
        CASE WHEN Title IS DISTINCT FROM prev.Title THEN 'Title' END,
        CASE WHEN Toilets IS DISTINCT FROM prev.Toilets THEN 'Toilets' END,
        CASE WHEN Type_of_listing IS DISTINCT FROM prev.Type_of_listing THEN 'Type_of_listing' END,
        CASE WHEN "View" IS DISTINCT FROM prev."View" THEN 'View' END,
        CASE WHEN Ward IS DISTINCT FROM prev.Ward THEN 'Ward' END,
        CASE WHEN poster IS DISTINCT FROM prev.poster THEN 'poster' END], lambda x: x IS NOT NULL)) AS changed
    FROM states WHERE is_item AND prev IS NOT NULL
)
SELECT * FROM c WHERE len(changed) > 0
