SELECT
    term,
    count(DISTINCT tweet_id) AS all_posts,
    count(DISTINCT tweet_id) FILTER (matches) AS matching_posts,
    matching_posts / (all_posts + 20) AS score
FROM $annotated_posts AS post JOIN $text_terms AS word USING (text)
WHERE term NOT IN (
    'electric', 'vehicles', 'vehicle', 'car',
    'range', 'anxiety', 'charge', 'point', 'ev', 'charging'
)
GROUP BY term
HAVING matching_posts > 0
ORDER BY score DESC, term
LIMIT 100
