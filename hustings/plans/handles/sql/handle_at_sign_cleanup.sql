SELECT * REPLACE (translate(twitter_handle_9, '@ ', '') AS twitter_handle_9) FROM social_handles
