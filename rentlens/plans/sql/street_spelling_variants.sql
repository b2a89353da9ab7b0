-- Raw street spellings merged into each clean street.
WITH m AS (
    SELECT Posting_id, Address, District, Ward, poster, Street FROM store_snapshot
), raw AS (
    SELECT coalesce(Street, split_part(Address, ',', 1)) AS raw FROM m
    WHERE District IS NOT NULL AND Ward IS NOT NULL AND poster IS NOT NULL
), c AS (
    SELECT raw, CASE WHEN raw IS NULL THEN NULL ELSE array_to_string(list_transform(
           string_split(regexp_replace(regexp_replace(replace(raw, 'Đường', ''),
               '[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', ' ', 'g'),
               '^ | $', '', 'g'), ' '),
           lambda w: upper(substring(w, 1, 1)) || lower(substring(w, 2))), ' ') END AS street
    FROM raw
)
SELECT street, count(*) AS n_posts, count(DISTINCT raw) AS n_variants, list_sort(list(DISTINCT raw)) AS variants
FROM c WHERE street IS NOT NULL GROUP BY street
