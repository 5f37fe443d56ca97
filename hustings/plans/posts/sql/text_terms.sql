-- The terms of each different text, as stored and unescaped, with their place among its tokens.
WITH texts AS (
    SELECT text, regexp_extract_all(lower(text), '[\pL\pN_][\pL\pN_'']*') AS tokens
    FROM (SELECT text FROM posts UNION SELECT text FROM $unescape_ampersand)
),
words AS (
    SELECT
        text,
        generate_subscripts(tokens, 1) AS place,
        regexp_replace(unnest(tokens), '''s\z', '') AS term
    FROM texts
)
SELECT *
FROM words
WHERE NOT regexp_full_match(term, '\pN+') AND term NOT IN (
    'a', 'and', 'are', 'for', 'in', 'is', 'it', 'of', 'on', 'that', 'the', 'this', 'to',
    'we', 'with', 'https', 't', 'co', 'amp'
)
