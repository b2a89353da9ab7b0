-- BM25 weight of every word in every post.
WITH texts AS (
    SELECT post_id, nfc_normalize(lower(coalesce(title, '') || ' ' || content)) AS text FROM post_table WHERE post_id IS NOT NULL
), words AS (
    SELECT post_id, list_filter(regexp_extract_all(text, '[\p{L}\p{M}\p{N}]+'), lambda x: x NOT IN (
        'và','của','là','có','trong','với','cho','các','về','tại','những','một','cái','đã','đến','đi')) AS words FROM texts
), totals AS (
    SELECT count(*) AS p, avg(len(words)) AS a FROM words
), counts AS (
    SELECT post_id, len(words) AS w, unnest(words) AS word FROM words
), n AS (
    SELECT word, post_id, w, count(*) AS n FROM counts GROUP BY word, post_id, w
), d AS (
    SELECT word, count(*) AS d FROM n GROUP BY word
)
SELECT n.word, post_id, n, ln(1 + (p - d + 0.5) / (d + 0.5)) * 2.2 * n / (n + 1.2 * (0.25 + 0.75 * w / a)) AS weight
FROM n JOIN d ON n.word = d.word CROSS JOIN totals
