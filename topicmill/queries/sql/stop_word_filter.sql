-- Articles split at white space, with and without stop words. See strip_numbers.sql for the lower-casing.
WITH tokenised AS (
    SELECT
        doc_id,
        regexp_extract_all(
            lower(regexp_replace(replace(text, 'İ', 'i' || chr(775)), '(\pL)Σ(\PL|$)', '\1ς\2', 'g')), '[^\s\v]+'
        ) AS words,
        (SELECT coalesce(list(lower(word)), []) FROM stop_words) AS listed
    FROM articles
    WHERE text IS NOT NULL
)
SELECT doc_id, words, [word FOR word IN words IF NOT list_contains(listed, word)] AS filtered
FROM tokenised
