-- Houses whose address parts have the same words, and the first house of each group.
WITH w AS (
    SELECT house_id, CAST(substring(house_id, 2) AS BIGINT) AS number,
           [list_filter(regexp_split_to_array(nfc_normalize(lower(part)), '[\s,\x{0B}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+'),
                        lambda x: x NOT IN ('', 'đường', 'phường', 'xã', 'quận', 'huyện'))
            FOR part IN [address, ward, district, city]] AS words
    FROM house_table
), keyed AS (
    SELECT *, CASE WHEN coalesce(len(words[1]), 0) = 0 THEN house_id END AS alone FROM w
)
SELECT house_id, 'H' || min(number) OVER p AS address_id, count(*) OVER p AS n_houses
FROM keyed WINDOW p AS (PARTITION BY words, alone)
