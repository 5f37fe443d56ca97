WITH counts AS $term_frequency
SELECT
    coalesce(singular.term, word.term) AS term,
    sum(word.n)::BIGINT AS n,
    sum(if(singular.term IS NULL, 0, word.n))::BIGINT AS plural_n
FROM counts AS word
LEFT JOIN counts AS singular ON word.term = singular.term || 's' AND singular.term NOT LIKE '%s'
GROUP BY 1
