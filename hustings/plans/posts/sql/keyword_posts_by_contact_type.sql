SELECT
    date_trunc('month', post_day)::DATE AS month_start,
    coalesce(contact_type, '') AS contact_type,
    coalesce(replace(contact_sub_type, ' ', ''), '') AS contact_sub_type,
    count(DISTINCT tweet_id) AS matching_posts,
    count(DISTINCT entity_id) AS posting_contacts
FROM $credited_posts AS post JOIN contacts ON id = entity_id
WHERE matches
GROUP BY 1, 2, 3
