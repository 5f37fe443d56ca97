WITH pointers (source_column, referenced_id) AS (
    SELECT 'addresses.contact_id', contact_id FROM addresses WHERE contact_id IS NOT NULL
    UNION ALL SELECT 'links.contact_id_a', contact_id_a FROM links
    UNION ALL SELECT 'links.contact_id_b', contact_id_b FROM links
    UNION ALL SELECT 'area_codes.entity_id', entity_id FROM area_codes
    UNION ALL SELECT 'social_handles.entity_id', entity_id FROM social_handles
    UNION ALL SELECT 'tag_assignments.entity_id', entity_id FROM tag_assignments
    UNION ALL SELECT 'roster.entity_id', entity_id FROM roster
)
SELECT
    source_column,
    referenced_id,
    if(id IS NULL, 'missing', 'deleted') AS problem,
    count(*) AS row_count
FROM pointers LEFT JOIN contacts ON id = referenced_id
WHERE id IS NULL OR is_deleted <> 0
GROUP BY ALL
UNION ALL
SELECT 'tag_assignments.tag_id', tag_id, 'missing', count(*)
FROM tag_assignments ANTI JOIN tag_definitions ON id = tag_id
GROUP BY tag_id
