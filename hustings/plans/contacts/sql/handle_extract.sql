SELECT * REPLACE (replace(twitter_handle_9, ' ', '') AS twitter_handle_9) FROM $non_blank
