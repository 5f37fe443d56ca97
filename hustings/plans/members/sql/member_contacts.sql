SELECT id AS mp_id, type, line1, postcode, email
FROM (SELECT DISTINCT id FROM $current_members WHERE member_status = 'active')
JOIN $explode_with_parent AS entry ON request_key = id::VARCHAR
