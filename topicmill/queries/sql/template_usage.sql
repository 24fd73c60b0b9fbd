-- Per template its uses and pages. A use starts with a run of exactly two braces.
WITH candidates AS (
    SELECT
        page_id,
        unnest(regexp_extract_all(regexp_replace(revision.text, '(?s)<!--.*?-->', '', 'g'), '\{+[^{}|]+(\||\}\})')) AS found
    FROM page_snapshot
),
names AS (
    SELECT page_id, trim(regexp_replace(regexp_extract(found, '^\{\{([^{}|]+)', 1), '[_\s\v]+', ' ', 'g'), ' ') AS name
    FROM candidates
),
per_page AS (
    SELECT if(regexp_matches(name, '^[a-z]'), upper(name[1]) || name[2:], name) AS template, page_id, count(*) AS uses
    FROM names
    WHERE name != '' AND NOT starts_with(name, '#')
    GROUP BY ALL
)
SELECT template, sum(uses)::BIGINT AS n_uses, count(*) AS n_pages, max(uses) AS max_per_page
FROM per_page
GROUP BY template
