SELECT
    entity_id,
    twitter_handle_9 AS stored_handle,
    found_handle,
    replace(replace(joined.origin, 'left', 'stored'), 'right', 'found') AS origin,
    CASE joined.origin
        WHEN 'left_only' THEN 'keep'
        WHEN 'right_only' THEN 'insert'
        ELSE if(twitter_handle_9 = found_handle, 'same', 'update')
    END AS outcome
FROM $outer_with_origin AS joined
