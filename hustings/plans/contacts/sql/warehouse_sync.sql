WITH counts AS (
    SELECT
        *,
        (SELECT count(*) FROM social_handles) AS stored_handles,
        (SELECT count(*) FROM tag_assignments) AS assignments
    FROM $row_count
)
SELECT
    unnest(['twitter_handles', 'contact_info_twitter', 'tag_info']) AS table_name,
    unnest([stored_handles, stored_handles, assignments]) AS source_rows,
    unnest([handle_rows, contact_rows, tag_rows]) AS loaded_rows
FROM counts
