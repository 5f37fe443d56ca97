SELECT * FROM social_handles WHERE replace(twitter_handle_9, ' ', '') <> ''
