SELECT DISTINCT contact_id_a, contact_id_b, id NOT IN (SELECT id FROM links) AS is_new
FROM $constituency_history
WHERE relationship_type_id = 16 AND is_active = 1
