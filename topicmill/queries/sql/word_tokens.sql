-- Every word of every article with its position. See strip_numbers.sql for the lower-casing.
WITH stripped AS (
    SELECT doc_id, regexp_replace(text, '[0-9]+([.,][0-9]+)*[\s\v]*', '', 'g') AS text FROM articles
),
lowered AS (
    SELECT doc_id, lower(regexp_replace(replace(text, 'İ', 'i' || chr(775)), '(\pL)Σ(\PL|$)', '\1ς\2', 'g')) AS text
    FROM stripped
),
matched AS (
    SELECT doc_id, regexp_extract_all(
        regexp_replace(text, '([\p{Han}\p{Hiragana}])', ' \1 ', 'g'),
        '[\p{L}\p{M}\p{Nd}_]+([.:''’‘·‧․][\p{L}\p{M}\p{Nd}_]+)*'
    ) AS found
    FROM lowered
)
SELECT doc_id, generate_subscripts(words, 1)::INT AS word_no, unnest(words) AS word
FROM (SELECT doc_id, [word FOR word IN found IF length(word) <= 255] AS words FROM matched)
