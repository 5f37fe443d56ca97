SELECT entity_id, twitter_handle_9, replace(twitter_handle_9, ' ', '') AS handle
FROM social_handles
