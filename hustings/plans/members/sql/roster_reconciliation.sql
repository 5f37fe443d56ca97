SELECT *
FROM (
    SELECT
        stored.id AS roster_id,
        entity_id,
        coalesce(member_number::VARCHAR, request_key) AS request_key,
        CASE
            WHEN stored.id IS NULL THEN if(member_status = 'active', 'missing_from_roster', NULL)
            WHEN member_number IS NULL THEN 'bad_number'
            WHEN member_status IS NULL THEN 'not_fetched'
            WHEN says_active AND member_status = 'former' THEN 'now_former'
            WHEN NOT says_active AND member_status = 'active' THEN 'now_active'
        END AS finding
    FROM $numbered_roster AS stored
    FULL JOIN $current_members AS member ON request_key = member_number::VARCHAR
)
WHERE finding IS NOT NULL
