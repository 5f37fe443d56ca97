SELECT * FROM contacts WHERE is_deleted = 0
