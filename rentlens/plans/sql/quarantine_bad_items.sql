-- Distinct feed items the listing tables cannot use, with the reasons.
WITH r AS (
    SELECT crawl_seq, Posting_id, list_filter([
        CASE WHEN Posting_id IS NULL OR NOT regexp_matches(regexp_replace(Posting_id,
            '^[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'),
            '^[0-9]+$') THEN 'bad_posting_id' END,
        CASE WHEN District IS NULL THEN 'missing_district' END,
        CASE WHEN poster IS NULL THEN 'missing_poster' END,
        CASE WHEN Ward IS NULL THEN 'missing_ward' END], lambda x: x IS NOT NULL) AS reasons
    FROM distinct_items
)
SELECT * FROM r WHERE len(reasons) > 0
