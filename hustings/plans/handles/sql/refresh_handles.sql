SELECT entity_id, coalesce(found_handle, twitter_handle_9) AS twitter_handle_9, note
FROM $outer_with_origin
