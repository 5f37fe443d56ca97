SELECT roster.* REPLACE (member_number AS parliament_api_number_68)
FROM roster JOIN $active_roster AS sitting USING (id)
