WITH claims AS (
    SELECT DISTINCT lower(translate(twitter_handle_9, '@ ', '')) AS handle, entity_id, display_name
    FROM social_handles JOIN contacts ON id = entity_id
    WHERE is_deleted = 0
)
SELECT *, count(*) OVER (PARTITION BY handle) AS holders
FROM claims
WHERE handle <> ''
QUALIFY holders > 1
