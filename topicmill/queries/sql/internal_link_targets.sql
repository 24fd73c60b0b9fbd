-- Per linked title its links, linking pages and most frequent label, and whether a page has that title.
WITH contents AS (
    SELECT
        page_id,
        unnest(regexp_extract_all(regexp_replace(revision.text, '(?s)<!--.*?-->', '', 'g'), '\[\[([^\[\]]*)\]\]', 1)) AS content
    FROM page_snapshot
),
names AS (
    SELECT page_id, regexp_extract(content, '^[^|#]*') AS name, content[instr(content, '|') + 1 :] AS label FROM contents
    UNION ALL
    SELECT NULL, title, NULL FROM page_snapshot
),
normalised AS (
    SELECT page_id, label, if(regexp_matches(tidy, '^[a-z]'), upper(tidy[1]) || tidy[2:], tidy) AS target
    FROM (SELECT *, trim(regexp_replace(name, '[_\s\v]+', ' ', 'g'), ' ') AS tidy FROM names)
),
links AS (
    SELECT *, count(*) OVER (PARTITION BY target, label) AS label_freq
    FROM normalised
    WHERE page_id IS NOT NULL AND target != '' AND NOT regexp_matches(target, '(?i)^:?(file|image|category):')
)
SELECT
    target,
    count(*) AS n_links,
    count(DISTINCT page_id) AS n_pages,
    first(label ORDER BY label_freq DESC, label) AS top_label,
    target IN (SELECT target FROM normalised WHERE page_id IS NULL) AS has_page
FROM links
GROUP BY target
