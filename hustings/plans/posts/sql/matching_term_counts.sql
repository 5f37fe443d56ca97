SELECT term, count(*) AS n
FROM (SELECT DISTINCT * FROM $phrase_filter) JOIN $text_terms AS word USING (text)
GROUP BY ALL
