SELECT * FROM $join_contact_handles WHERE EXISTS (SELECT 1 FROM tag_assignments)
