SELECT
    party_id AS id,
    party_name AS name,
    party_abbreviation AS abbreviation,
    member_number AS mp_id
FROM $active_roster AS sitting
JOIN $current_members AS member ON request_key = member_number::VARCHAR
WHERE has_party
