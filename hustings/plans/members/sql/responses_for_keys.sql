SELECT member_number, response_id, fetched_at, body
FROM (SELECT DISTINCT member_number FROM $active_roster)
JOIN responses ON request_key = member_number::VARCHAR
WHERE endpoint = 'biography' AND status = 200
QUALIFY response_id = max(response_id) OVER (PARTITION BY request_key)
