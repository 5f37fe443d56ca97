WITH winners AS (
    SELECT entity_id, arg_max(handle, response_id) AS handle
    FROM $name_slug AS mp JOIN $handle_from_url AS page USING (request_key)
    WHERE page.handle <> ''
    GROUP BY ALL
)
SELECT entity_id, coalesce(handle, twitter_handle_9) AS twitter_handle_9, note
FROM social_handles FULL JOIN winners USING (entity_id)
