-- The change rows that each address causes, before a run's date is filled in.
SELECT
    address.id AS address_id,
    change_kind,
    contact_id AS contact_id_a,
    if(change_kind = 'close', contact_id_b, entity_id) AS contact_id_b,
    16 AS relationship_type_id,
    start_date,
    end_date,
    if(change_kind = 'close', 0, 1) AS is_active,
    description,
    0 AS is_permission_a_b,
    0 AS is_permission_b_a,
    NULL::BIGINT AS case_id
FROM $drop_null_rows AS address
LEFT JOIN $current_links AS link ON contact_id_a = contact_id,
    unnest(if(link.id IS NULL, ['new'], ['close', 'open'])) AS kinds (change_kind)
WHERE link.contact_id_b IS DISTINCT FROM entity_id
