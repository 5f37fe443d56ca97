SELECT *
FROM $tracked_matches
QUALIFY row_number() OVER (
    PARTITION BY lower(user_name) ORDER BY posted_at DESC, tweet_id DESC, text, user_name
) <= 301
