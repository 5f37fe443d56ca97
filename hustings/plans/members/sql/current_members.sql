SELECT * FROM $fetched_members WHERE is_current
