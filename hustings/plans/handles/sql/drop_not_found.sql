SELECT entity_id, handle AS found_handle
FROM $name_slug AS mp JOIN $profile_links AS page USING (request_key)
WHERE handle <> ''
