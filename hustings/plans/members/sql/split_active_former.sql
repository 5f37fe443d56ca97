SELECT request_key, end_date, member_status FROM $current_members
