WITH erased AS (SELECT id FROM contacts WHERE is_deleted = 1),
holders AS (
    SELECT id, is_deleted, lower(translate(twitter_handle_9, ' @', '')) AS handle
    FROM social_handles JOIN contacts ON id = entity_id
    WHERE handle <> ''
),
silenced AS (
    SELECT handle, list(DISTINCT id) AS ids FROM holders GROUP BY handle HAVING bool_and(is_deleted = 1)
),
owned (table_name, owners) AS (
    SELECT 'contacts', [id] FROM contacts
    UNION ALL SELECT 'addresses', [contact_id] FROM addresses
    UNION ALL SELECT 'links', [contact_id_a, contact_id_b] FROM links
    UNION ALL SELECT 'area_codes', [entity_id] FROM area_codes
    UNION ALL SELECT 'social_handles', [entity_id] FROM social_handles
    UNION ALL SELECT 'tag_assignments', [entity_id] FROM tag_assignments
    UNION ALL SELECT 'roster', [entity_id] FROM roster
    UNION ALL SELECT 'posts', coalesce(ids, [NULL]) FROM posts LEFT JOIN silenced ON handle = lower(user_name)
),
claims AS (SELECT table_name, row_number() OVER () AS place, unnest(owners) AS owner FROM owned)
SELECT
    table_name,
    count(DISTINCT place) AS rows_before,
    count(DISTINCT place) FILTER (id IS NOT NULL) AS rows_removed,
    rows_before - rows_removed AS rows_after,
    count(DISTINCT id) AS contacts_affected
FROM unnest([
    'contacts', 'addresses', 'links', 'area_codes', 'social_handles', 'tag_assignments', 'roster', 'posts'
]) AS names (table_name)
LEFT JOIN claims USING (table_name)
LEFT JOIN erased ON id = owner
GROUP BY table_name
