SELECT
    handle,
    count(DISTINCT entity_id) AS holders,
    count(DISTINCT tweet_id) AS post_count,
    count(DISTINCT post_day) AS active_days,
    min(posted_at) AS first_post_at,
    max(posted_at) AS last_post_at,
    CASE
        WHEN max(post_day) >= DATE '2023-11-01' THEN 'active'
        WHEN count(tweet_id) > 0 THEN 'quiet'
        ELSE 'never'
    END AS activity
FROM $handle_holders AS holder LEFT JOIN $annotated_posts AS post USING (handle)
GROUP BY handle
