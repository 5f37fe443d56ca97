WITH spoken AS (
    SELECT DISTINCT party_id, tweet_id, posted_at, text, user_name
    FROM $credited_posts AS post JOIN $party_members AS member USING (entity_id)
),
counts AS (
    SELECT party_id, term, count(*) AS n, (sum(count(*)) OVER (PARTITION BY term))::BIGINT AS n_all
    FROM spoken JOIN $text_terms AS word USING (text)
    GROUP BY party_id, term
)
SELECT
    party_id,
    (row_number() OVER (PARTITION BY party_id ORDER BY n / (n_all + 20) DESC, term))::INTEGER
        AS term_rank,
    term,
    n,
    n_all,
    n / (n_all + 20) AS score
FROM counts
QUALIFY term_rank <= 20
