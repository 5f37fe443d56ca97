SELECT posted_at AS datetime, tweet_id AS tweetID, text, user_name AS userName FROM posts
