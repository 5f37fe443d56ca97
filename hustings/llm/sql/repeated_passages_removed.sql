WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row, doc_id,
           regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), words AS MATERIALIZED (
    SELECT row, doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place,
           len(words) AS n_words
    FROM texts
), windows AS (
    SELECT row, doc_id, place, word,
           CASE WHEN place + 12 <= n_words THEN string_agg(word, ' ') OVER (
               PARTITION BY row ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING
           ) END AS passage
    FROM words
), judged AS (
    SELECT row, place, word,
           coalesce(passage IS NOT NULL AND doc_id > min(doc_id) OVER (PARTITION BY passage), false)
               AS repeats
    FROM windows
), covered AS (
    SELECT row, place, word, bool_or(repeats) OVER (
               PARTITION BY row ORDER BY place ROWS BETWEEN 12 PRECEDING AND CURRENT ROW
           ) AS removed
    FROM judged
), kept AS (
    SELECT row, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS text
    FROM covered WHERE NOT removed GROUP BY row
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
       sha256(coalesce(text, '')) AS kept_sha256
FROM texts LEFT JOIN kept USING (row)
