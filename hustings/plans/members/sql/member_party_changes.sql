SELECT
    response_id,
    request_key,
    fetched_at AS noticed_at,
    lag(party_id) OVER fetches AS old_party_id,
    lag(party_name) OVER fetches AS old_party_name,
    party_id AS new_party_id,
    party_name AS new_party_name
FROM $fetched_members
WHERE party_id IS NOT NULL
WINDOW fetches AS (PARTITION BY request_key ORDER BY response_id)
QUALIFY old_party_id <> new_party_id
