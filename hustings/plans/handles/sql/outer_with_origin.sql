SELECT
    entity_id,
    twitter_handle_9,
    note,
    found_handle,
    CASE
        WHEN found.entity_id IS NULL THEN 'left_only'
        WHEN social_handles.entity_id IS NULL THEN 'right_only'
        ELSE 'both'
    END AS origin
FROM social_handles FULL JOIN $drop_not_found AS found USING (entity_id)
