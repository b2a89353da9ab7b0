-- Listings per city and month of a valid d/M/yyyy posting date.
SELECT city,
       CASE WHEN regexp_matches(publish_date, '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$')
            THEN strftime(TRY_CAST(regexp_extract(publish_date, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$', 3) || '-' ||
                 lpad(regexp_extract(publish_date, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$', 2), 2, '0') || '-' ||
                 lpad(regexp_extract(publish_date, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$', 1), 2, '0') AS DATE), '%Y-%m')
       END AS month,
       count(*) AS n_posts
FROM clean_listings GROUP BY ALL
