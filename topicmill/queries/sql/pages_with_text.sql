-- Every page that has a text, be it empty.
SELECT page_id, title, revision.text AS text
FROM page_snapshot
WHERE revision.text IS NOT NULL
