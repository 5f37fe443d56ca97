SELECT post_day, phrase, count(DISTINCT tweet_id) AS matching_posts, max(posted_at) AS last_post_at
FROM (SELECT *, unnest(phrases) AS phrase FROM $annotated_posts)
GROUP BY ALL
