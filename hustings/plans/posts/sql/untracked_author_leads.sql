WITH holders AS (SELECT entity_id, lower(handle) AS handle FROM $remove_spaces WHERE handle <> ''),
leads AS (
    SELECT
        handle AS author,
        count(DISTINCT tweet_id) AS matching_posts,
        max(posted_at) AS last_match_at
    FROM $annotated_posts AS post ANTI JOIN holders USING (handle)
    WHERE matches
    GROUP BY ALL
)
SELECT
    *,
    (SELECT min(entity_id) FROM holders WHERE replace(handle, '@', '') = nullif(author, ''))
        AS likely_contact_id
FROM leads
ORDER BY matching_posts DESC, author
LIMIT 100
