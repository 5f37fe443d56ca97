SELECT request_key, house_number, house FROM $current_members
