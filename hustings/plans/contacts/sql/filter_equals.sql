SELECT *
FROM contacts
WHERE is_deleted = 0 AND lower(rtrim(contact_sub_type, ' ')) = 'member_of_uk_parliament'
