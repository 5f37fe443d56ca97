SELECT * FROM links WHERE relationship_type_id = 16 AND is_active = 1
