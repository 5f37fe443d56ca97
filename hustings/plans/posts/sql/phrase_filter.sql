SELECT tweet_id, posted_at, text, user_name FROM $annotated_posts WHERE matches
