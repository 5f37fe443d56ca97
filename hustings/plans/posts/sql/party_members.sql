SELECT DISTINCT entity_id, party.id AS party_id, party.name AS party_name
FROM $active_roster AS sitting JOIN $member_parties AS party ON mp_id = member_number
WHERE party.id IS NOT NULL
