SELECT * FROM $wanted_links WHERE contact_id_a NOT IN (SELECT contact_id_a FROM $current_links)
