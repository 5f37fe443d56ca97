SELECT id, entity_id, member_number
FROM $numbered_roster
WHERE says_active
    AND entity_id IN (SELECT id FROM $filter_equals)
    AND (member_number IS NOT NULL OR coalesce(trim(parliament_api_number_68, ' '), '') = '')
