SELECT contact_id, postal_code AS postcode FROM addresses
UNION ALL BY NAME
SELECT postcode, request_key FROM $explode_with_parent
