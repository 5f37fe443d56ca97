SELECT
    row_number() OVER (ORDER BY posted_at DESC, tweet_id DESC, text NULLS LAST, user_name) AS id,
    *
FROM $distinct_rows
