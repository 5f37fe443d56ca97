SELECT * FROM posts ORDER BY posted_at DESC, tweet_id DESC, text NULLS LAST, user_name LIMIT 30
