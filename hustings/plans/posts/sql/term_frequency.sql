SELECT term, count(*) AS n, count(DISTINCT tweet_id) AS post_count
FROM $distinct_rows AS post JOIN $text_terms AS word USING (text)
GROUP BY ALL
