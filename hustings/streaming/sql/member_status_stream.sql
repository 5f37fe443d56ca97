SELECT request_key, response_id, member_status, house, party_id, party_name
FROM $fetched_members
QUALIFY response_id = max(response_id) OVER (PARTITION BY request_key)
