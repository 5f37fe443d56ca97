SELECT tweet_id, if(text IS NULL, NULL, coalesce(listed, '')) AS terms
FROM posts
LEFT JOIN (
    SELECT text, string_agg(term, ' ' ORDER BY place) AS listed FROM $text_terms GROUP BY ALL
) USING (text)
