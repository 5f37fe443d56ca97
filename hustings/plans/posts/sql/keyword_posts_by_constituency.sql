SELECT
    contact_id_b AS constituency_id,
    year(post_day)::INTEGER AS post_year,
    count(DISTINCT tweet_id) AS matching_posts,
    count(DISTINCT entity_id) AS posting_contacts
FROM $credited_posts AS post JOIN links ON contact_id_a = entity_id
WHERE matches
    AND relationship_type_id = 16
    AND (start_date IS NULL OR start_date <= post_day)
    AND (end_date > post_day OR (end_date IS NULL AND is_active = 1))
GROUP BY ALL
