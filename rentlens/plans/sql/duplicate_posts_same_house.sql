-- Posts of one house whose titles agree up to case and spacing.
WITH k AS (
    SELECT house_id, post_id,
           regexp_replace(regexp_replace(lower(title),
               '[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g'),
               '^ | $', '', 'g') AS title_key
    FROM post_table WHERE post_id IS NOT NULL AND title IS NOT NULL
)
SELECT house_id, title_key, count(*) AS n_posts, list_sort(list(post_id)) AS post_ids
FROM k GROUP BY house_id, title_key HAVING count(*) >= 2
