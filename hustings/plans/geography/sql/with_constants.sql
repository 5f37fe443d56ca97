SELECT
    contact_id_a,
    contact_id_b,
    16 AS relationship_type_id,
    0 AS is_permission_a_b,
    0 AS is_permission_b_a,
    NULL::BIGINT AS case_id
FROM $wanted_links
