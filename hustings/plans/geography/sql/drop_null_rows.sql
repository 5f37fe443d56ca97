SELECT * FROM $lookup_postcodes WHERE contact_id IS NOT NULL AND entity_id IS NOT NULL
