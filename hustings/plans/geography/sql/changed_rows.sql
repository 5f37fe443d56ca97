SELECT * FROM $match_existing WHERE contact_id_b <> linked_to
