SELECT * FROM roster WHERE entity_id IN (SELECT id FROM $filter_equals)
