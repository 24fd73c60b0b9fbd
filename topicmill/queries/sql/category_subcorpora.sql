-- All pages below each top category with their least depth, by walking every path that repeats no page.
WITH RECURSIVE listed AS (
    SELECT
        page_id,
        if(starts_with(title, 'Category:'), title[10:], NULL) AS own_name,
        unnest(regexp_extract_all(
            regexp_replace(revision.text, '(?s)<!--.*?-->', '', 'g'), '(?i)\[\[ *category *:([^\[\]|]*)(\|[^\[\]]*)?\]\]', 1
        )) AS parent_name
    FROM page_snapshot
),
tidied AS (
    SELECT page_id, [trim(regexp_replace(name, '[_\s\v]+', ' ', 'g'), ' ') FOR name IN [own_name, parent_name]] AS names
    FROM listed
),
normalised AS (
    SELECT page_id, [if(regexp_matches(name, '^[a-z]'), upper(name[1]) || name[2:], name) FOR name IN names] AS names
    FROM tidied
),
members AS MATERIALIZED (
    SELECT DISTINCT page_id, names[1] AS stands_for, names[2] AS category FROM normalised WHERE names[2] != ''
),
reached AS (
    SELECT category AS root_category, page_id, stands_for, [page_id] AS path
    FROM members
    WHERE category NOT IN (SELECT stands_for FROM members WHERE stands_for IS NOT NULL)
    UNION ALL
    SELECT root_category, members.page_id, members.stands_for, list_append(path, members.page_id)
    FROM reached JOIN members ON members.category = reached.stands_for
    WHERE NOT list_contains(path, members.page_id)
)
SELECT root_category, page_id, min(len(path))::INT AS depth
FROM reached
GROUP BY ALL
