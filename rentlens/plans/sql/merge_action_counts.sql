-- Insert, update or no-change per distinct feed item against its predecessor.
SELECT CASE WHEN prev IS NULL THEN 'insert'
            WHEN Title IS NOT DISTINCT FROM prev.Title AND Address IS NOT DISTINCT FROM prev.Address
             AND City IS NOT DISTINCT FROM prev.City AND District IS NOT DISTINCT FROM prev.District
             AND Ward IS NOT DISTINCT FROM prev.Ward AND Street IS NOT DISTINCT FROM prev.Street
             AND Rental_price IS NOT DISTINCT FROM prev.Rental_price
             AND Room_area IS NOT DISTINCT FROM prev.Room_area
             AND Bedrooms IS NOT DISTINCT FROM prev.Bedrooms AND Toilets IS NOT DISTINCT FROM prev.Toilets
             AND poster IS NOT DISTINCT FROM prev.poster
             AND Posting_date IS NOT DISTINCT FROM prev.Posting_date
             AND Type_of_listing IS NOT DISTINCT FROM prev.Type_of_listing
             AND "View" IS NOT DISTINCT FROM prev."View"
             AND "Describe" IS NOT DISTINCT FROM prev."Describe" THEN 'unchanged'
            ELSE 'update' END AS action,
       count(*) AS n_items
FROM states WHERE is_item
GROUP BY 1
