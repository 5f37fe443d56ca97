SELECT DISTINCT lower(twitter_handle_9) AS handle, entity_id FROM $handle_extract
