WITH words AS (SELECT * FROM $distinct_rows AS post JOIN $text_terms AS word USING (text))
SELECT * FROM $scored_pairs
