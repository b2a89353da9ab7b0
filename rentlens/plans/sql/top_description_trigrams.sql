-- The 50 trigrams found in the most post descriptions.
WITH t AS (
    SELECT DISTINCT post_id, unnest(trigrams) AS trigram FROM description_trigrams WHERE post_id IS NOT NULL
), c AS (
    SELECT trigram, count(*) AS n_posts FROM t GROUP BY trigram
)
SELECT CAST(row_number() OVER (ORDER BY n_posts DESC, trigram) AS INTEGER) AS rank, trigram, n_posts
FROM c ORDER BY n_posts DESC, trigram LIMIT 50
