SELECT member_status, id, name, party_name, house_number AS house, end_date FROM $current_members
