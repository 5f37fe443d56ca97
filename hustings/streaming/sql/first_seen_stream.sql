SELECT DISTINCT contact_id FROM $eligible_addresses WHERE contact_id IS NOT NULL
