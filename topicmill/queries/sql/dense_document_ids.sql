-- The articles that have a text, numbered from 0 in id order.
SELECT doc_id, row_number() OVER (ORDER BY doc_id) - 1 AS doc_no, title
FROM articles
WHERE text IS NOT NULL
