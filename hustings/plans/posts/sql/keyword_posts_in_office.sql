SELECT
    entity_id,
    job_title_11,
    count(DISTINCT tweet_id) AS all_posts,
    count(DISTINCT tweet_id) FILTER (matches) AS matching_posts
FROM $job_history AS job JOIN $credited_posts AS post USING (entity_id)
WHERE job_title_11 IS NOT NULL
    AND post_day >= start_date_12
    AND (end_date_13 IS NULL OR post_day < end_date_13)
GROUP BY ALL
