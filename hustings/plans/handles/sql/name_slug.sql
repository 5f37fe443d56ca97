SELECT id AS entity_id, first_name || '-' || last_name AS request_key
FROM $filter_equals
WHERE suffix_id = 9 AND first_name IS NOT NULL AND last_name IS NOT NULL
