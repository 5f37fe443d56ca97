SELECT id, contact_id, address.postal_code, postcode AS pcd, entity_id
FROM $eligible_addresses AS address
JOIN $normalize_postcode AS normalized USING (id)
LEFT JOIN $postcode_lookup AS lookup ON lookup.pcd = postcode
