SELECT
    id AS tag_id,
    name,
    count(DISTINCT assignment.entity_id) AS tagged_contacts,
    count(DISTINCT post.entity_id) AS posting_contacts,
    count(DISTINCT tweet_id) AS matching_posts,
    posting_contacts / nullif(tagged_contacts, 0) AS posting_share
FROM tag_definitions
LEFT JOIN tag_assignments AS assignment ON assignment.tag_id = id
LEFT JOIN (SELECT * FROM $credited_posts WHERE matches) AS post USING (entity_id)
GROUP BY id, name
