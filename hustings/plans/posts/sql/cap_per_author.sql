SELECT *
FROM $distinct_rows
QUALIFY row_number() OVER (
    PARTITION BY lower(user_name) ORDER BY posted_at DESC, tweet_id DESC, text NULLS LAST, user_name
) <= 301
