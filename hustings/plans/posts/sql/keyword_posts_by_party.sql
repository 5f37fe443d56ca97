SELECT
    party_id,
    min(party_name) AS party_name,
    count(DISTINCT entity_id) AS mps,
    count(DISTINCT entity_id) FILTER (matches) AS matching_mps,
    count(DISTINCT tweet_id) AS all_posts,
    count(DISTINCT tweet_id) FILTER (matches) AS matching_posts
FROM $party_members AS member LEFT JOIN $credited_posts AS post USING (entity_id)
GROUP BY ALL
