-- Every post with its author's handle, its UTC day and the search phrases that it holds.
-- A phrase is held if it still occurs once all words of both are put between markers.
WITH marked AS (
    SELECT *, regexp_replace(lower(text), '[\pL\pN_]+', '<\0>', 'g') AS marked_text FROM posts
)
SELECT
    * EXCLUDE (marked_text),
    lower(user_name) AS handle,
    make_timestamp(epoch_us(posted_at))::DATE AS post_day,
    [
        phrase
        FOR phrase IN [
            'electric vehicles',
            'electric vehicle',
            'electric car',
            'range anxiety',
            'charge point',
            'ev charging'
        ]
        IF contains(marked_text, '<' || replace(phrase, ' ', '> <') || '>')
    ] AS phrases,
    len(phrases) > 0 AS matches
FROM marked
