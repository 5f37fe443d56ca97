SELECT response_id, member_status IS NOT NULL AS is_usable, id, name
FROM $response_scan AS response LEFT JOIN $fetched_members AS member USING (response_id)
