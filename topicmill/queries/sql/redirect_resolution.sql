-- Where each redirect ends, by following it one hop at a time until a page is missing, final or seen before.
WITH RECURSIVE extracted AS (
    SELECT
        page_id,
        title,
        nullif(regexp_extract(revision.text, '(?i)^[\s\v]*#redirect[\s\v]*:?[\s\v]*\[\[([^\[\]]+)\]\]', 1), '') AS link
    FROM page_snapshot
),
tidied AS (
    SELECT
        page_id,
        [trim(regexp_replace(name, '[_\s\v]+', ' ', 'g'), ' ') FOR name IN [title, regexp_extract(link, '^[^|#]*')]] AS names
    FROM extracted
),
named AS MATERIALIZED (
    SELECT page_id, names[1] AS title, names[2] AS target
    FROM (
        SELECT page_id, [if(regexp_matches(name, '^[a-z]'), upper(name[1]) || name[2:], name) FOR name IN names] AS names
        FROM tidied
    )
),
holders AS MATERIALIZED (
    SELECT * FROM named QUALIFY row_number() OVER (PARTITION BY title ORDER BY page_id) = 1
),
walk AS (
    SELECT page_id, target, target AS next_title, [page_id] AS path, 'open' AS status FROM named WHERE target IS NOT NULL
    UNION ALL
    SELECT
        walk.page_id,
        walk.target,
        holders.target,
        list_append(path, holders.page_id),
        CASE
            WHEN holders.page_id IS NULL THEN 'broken'
            WHEN holders.target IS NULL THEN 'resolved'
            WHEN list_contains(path, holders.page_id) THEN 'loop'
            ELSE 'open'
        END
    FROM walk LEFT JOIN holders ON holders.title = walk.next_title
    WHERE status = 'open'
)
SELECT
    page_id,
    target,
    status,
    if(status = 'resolved', path[-1], NULL) AS final_page_id,
    if(status = 'resolved', len(path) - 1, NULL)::INT AS hops
FROM walk
WHERE status != 'open'
