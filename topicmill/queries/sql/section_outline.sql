-- Headings with their outline numbers. Each depth counts its headings since the last one of a lower level.
WITH pages AS (
    SELECT page_id, string_split(regexp_replace(revision.text, '(?s)<!--.*?-->', '', 'g'), chr(10)) AS lines
    FROM page_snapshot
),
lines AS (
    SELECT page_id, generate_subscripts(lines, 1) AS line_no, regexp_replace(unnest(lines), '[\s\v]+$', '') AS line
    FROM pages
),
measured AS (
    SELECT *, least(
        6, length(line) - length(ltrim(line, '=')), length(line) - length(rtrim(line, '=')), (length(line) - 1) // 2
    )::INT AS heading_level
    FROM lines
),
headings AS (
    SELECT
        page_id,
        (row_number() OVER (PARTITION BY page_id ORDER BY line_no))::INT AS heading_no,
        heading_level,
        regexp_replace(line[heading_level + 1 : length(line) - heading_level], '^[\s\v]+|[\s\v]+$', '', 'g') AS heading
    FROM measured
    WHERE heading_level > 0
),
restarts AS (
    SELECT *, sum((heading_level < depth)::INT) OVER (PARTITION BY page_id, depth ORDER BY heading_no) AS restart_no
    FROM (SELECT *, unnest([2, 3, 4, 5, 6]) AS depth FROM headings)
),
counted AS (
    SELECT *, sum((heading_level = depth)::INT) OVER (PARTITION BY page_id, depth, restart_no ORDER BY heading_no) AS n
    FROM restarts
)
SELECT
    page_id,
    heading_no,
    heading_level,
    string_agg(if(depth <= heading_level, greatest(n, 1) || '.', ''), '' ORDER BY depth) AS outline_number,
    heading
FROM counted
GROUP BY ALL
