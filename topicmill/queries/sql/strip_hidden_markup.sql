-- Pages without comments, extension elements, page switches and illegal characters, in that order.
WITH element AS (
    SELECT '(?is)' || string_agg(
        replace('<NAME(?:[\s\v][^<>]*)?/>|<NAME(?:[\s\v][^<>]*)?>.*?</NAME[\s\v]*>', 'NAME', name), '|'
    ) AS pattern
    FROM (VALUES ('ref'), ('references'), ('math'), ('gallery'), ('nowiki')) AS names(name)
),
without_comments AS (
    SELECT page_id, regexp_replace(revision.text, '(?s)<!--.*?-->', '', 'g') AS text
    FROM page_snapshot
    WHERE revision.text IS NOT NULL
),
without_elements AS (
    SELECT page_id, regexp_replace(text, (SELECT pattern FROM element), '', 'g') AS text
    FROM without_comments
)
SELECT
    page_id,
    regexp_replace(
        regexp_replace(text, '__[A-Z]+__', '', 'g'),
        '[\x00-\x08\x0B\x0C\x0E-\x1F\x7F\x{FDD0}-\x{FDEF}\x{FFFE}\x{FFFF}]', '', 'g'
    ) AS text
FROM without_elements
