-- Pages without tags and emphasis marks. The text is cut at its line breaks and joined again with <br>.
WITH lines AS (
    SELECT page_id, regexp_split_to_array(revision.text, '<[Bb][Rr]([\s\v/][^<>]*)?>') AS parts
    FROM page_snapshot
    WHERE revision.text IS NOT NULL
)
SELECT
    page_id,
    regexp_replace(
        array_to_string([regexp_replace(part, '</?[A-Za-z][^<>]*>', '', 'g') FOR part IN parts], '<br>'),
        '''{2,5}', '', 'g'
    ) AS text
FROM lines
