SELECT id, contact_type, contact_sub_type, display_name, twitter_handle_9
FROM contacts JOIN social_handles ON id = entity_id
