SELECT * FROM $current_links WHERE contact_id_a IN (SELECT contact_id FROM $eligible_addresses)
