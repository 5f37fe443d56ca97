SELECT DISTINCT tweet_id, posted_at, replace(text, '&amp;', '&') AS text, user_name
FROM $annotated_posts
WHERE matches AND post_day >= DATE '2021-09-27' AND handle IN (SELECT handle FROM $handle_holders)
