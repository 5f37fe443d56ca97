WITH residents AS (
    SELECT DISTINCT
        contact_id_b AS entity_id,
        contact_id_a,
        contact_id_a IN (SELECT entity_id FROM $non_blank) AS has_handle,
        contact_id_a IN (SELECT entity_id FROM $join_tags) AS has_tag
    FROM $current_links
    WHERE contact_id_a IN (SELECT id FROM contacts WHERE is_deleted = 0)
)
SELECT
    entity_id AS constituency_id,
    display_name AS constituency_name,
    count(contact_id_a) AS constituents,
    count(*) FILTER (has_handle) AS with_handle,
    count(*) FILTER (has_tag) AS with_tag
FROM (SELECT DISTINCT entity_id FROM area_codes)
LEFT JOIN residents USING (entity_id)
LEFT JOIN contacts ON id = entity_id
GROUP BY ALL
