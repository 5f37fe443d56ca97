-- A word or phrase is held if it still occurs once all words of both are put between markers.
WITH marked AS (
    SELECT
        *,
        lower(user_name) AS handle,
        make_timestamp(epoch_us(posted_at))::DATE AS day,
        regexp_replace(lower(text), '[\pL\pN_]+', '<\0>', 'g') AS words
    FROM posts
),
tested AS (
    SELECT *, unnest([1, 2, 3, 4, 5, 6]) AS search_id, unnest([
        contains(words, '<electric>') AND contains(words, '<vehicle>'),
        (contains(words, '<charge> <point>') OR contains(words, '<range> <anxiety>'))
            AND (contains(words, '<battery>') OR contains(words, '<grid>'))
            AND day >= DATE '2021-09-27',
        contains(words, '<ev> <charging>') AND handle = 'zorvel_voltfeed' AND day >= DATE '2023-01-01',
        contains(words, '<of> <the>')
            AND (contains(words, '<tariff>') OR contains(words, '<council>') AND contains(words, '<bus>')),
        handle = 'zorvel_voltfeed' AND day >= DATE '2024-01-01',
        contains(words, '<éclavé>') OR contains(words, '<7kw>')
    ]) AS is_met
    FROM marked
)
SELECT search_id, tweet_id, min(posted_at) AS posted_at, min(handle) AS author
FROM tested
WHERE is_met
GROUP BY search_id, tweet_id
