-- Per post: lower-cased tokens without stop words, and their trigrams,
-- built literally (no shortcuts) from post_table.
WITH t AS (
    SELECT post_id,
           CASE WHEN regexp_matches(lower(content), '^[ \t\n\x{0B}\f\r]+$') THEN []::VARCHAR[]
                ELSE string_split_regex(regexp_replace(lower(content), '[ \t\n\x{0B}\f\r]+$', ''),
                                        '[ \t\n\x{0B}\f\r]') END AS raw_tokens
    FROM post_table
),
f AS (
    SELECT post_id,
           list_filter(raw_tokens, lambda x: NOT list_contains(
               ['và','của','là','có','trong','với','cho','các','về','tại','những','một','cái','đã','đến','đi'],
               lower(x))) AS tokens
    FROM t
)
SELECT post_id, tokens,
       list_transform(range(1, len(tokens) - 1), lambda i: array_to_string(tokens[i:i + 2], ' ')) AS trigrams
FROM f
