-- Each page's newest version among the snapshot and the feed, unless that is a deletion. The snapshot wins ties.
WITH candidates AS (
    SELECT page_id, ns, title, rev_id, edited_at, revision.text AS text, false AS is_deletion, true AS is_snapshot
    FROM page_snapshot
    UNION ALL
    SELECT page_id, ns, title, rev_id, edited_at, revision.text, is_deletion, false
    FROM page_revisions
)
SELECT
    page_id, ns, title, rev_id, edited_at, text,
    CASE
        WHEN is_snapshot THEN 'kept'
        WHEN bool_or(is_snapshot) OVER (PARTITION BY page_id) THEN 'updated'
        ELSE 'inserted'
    END AS outcome
FROM candidates
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY edited_at DESC, rev_id DESC, is_snapshot DESC) = 1
    AND NOT is_deletion
