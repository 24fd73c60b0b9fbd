-- Articles in lower case without numbers. DuckDB lower-cases letter by letter, so the two letters
-- that Unicode treats otherwise, the dotted capital I and a word's final sigma, are mapped first.
WITH stripped AS (
    SELECT
        doc_id,
        regexp_replace(text, '[0-9]+([.,][0-9]+)*[\s\v]*', '', 'g') AS rest,
        len(regexp_extract_all(text, '[0-9]+([.,][0-9]+)*[\s\v]*'))::INT AS n_numbers
    FROM articles
)
SELECT
    doc_id,
    lower(regexp_replace(replace(rest, 'İ', 'i' || chr(775)), '(\pL)Σ(\PL|$)', '\1ς\2', 'g')) AS text,
    n_numbers
FROM stripped
