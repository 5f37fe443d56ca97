WITH words AS (SELECT * FROM $keyword_posts AS post JOIN $text_terms AS word USING (text)),
pairs AS $scored_pairs,
singles AS (
    SELECT term, sum(n) AS n
    FROM (
        SELECT term, 1 AS n FROM words
        UNION ALL SELECT first_term, -n FROM pairs
        UNION ALL SELECT second_term, -n FROM pairs
    )
    GROUP BY term
    HAVING sum(n) > 0
),
cloud AS (
    SELECT coalesce(singular.term, word.term) AS term, sum(word.n)::BIGINT AS n
    FROM singles AS word
    LEFT JOIN singles AS singular
        ON word.term = singular.term || 's' AND singular.term NOT LIKE '%s'
    GROUP BY 1
    UNION ALL
    SELECT first_term || ' ' || second_term, n FROM pairs
)
SELECT term, n, n / max(n) OVER () AS weight FROM cloud ORDER BY n DESC, term LIMIT 200
