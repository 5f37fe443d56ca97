SELECT * FROM $phrase_filter UNION SELECT * FROM $posts_by_handles
