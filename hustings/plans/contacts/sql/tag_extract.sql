SELECT tag_id, name, description FROM $join_tags
