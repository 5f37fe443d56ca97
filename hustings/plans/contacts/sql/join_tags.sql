SELECT tag_id, entity_id, name, description
FROM tag_assignments JOIN tag_definitions ON tag_id = id
