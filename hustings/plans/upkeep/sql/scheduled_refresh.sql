WITH history AS MATERIALIZED $constituency_history,
handles AS MATERIALIZED $refresh_handles,
counts (job_name, rows_before, rows_after, rows_removed) AS (
    VALUES
        ('postcode_lookup', 0, (SELECT count(*) FROM $postcode_lookup), 0),
        (
            'constituency_history',
            (SELECT count(*) FROM links),
            (SELECT count(*) FROM history),
            (SELECT count(*) FROM (FROM links EXCEPT ALL FROM history))
        ),
        ('member_directory', 0, (SELECT count(*) FROM $member_directory), 0),
        ('member_contacts', 0, (SELECT count(*) FROM $member_contacts), 0),
        ('job_history', 0, (SELECT count(*) FROM $job_history), 0),
        (
            'refresh_handles',
            (SELECT count(*) FROM social_handles),
            (SELECT count(*) FROM handles),
            (SELECT count(*) FROM (FROM social_handles EXCEPT ALL FROM handles))
        ),
        ('handle_extract', 0, (WITH social_handles AS (FROM handles) SELECT count(*) FROM $handle_extract), 0),
        (
            'contact_handle_extract',
            0,
            (WITH social_handles AS (FROM handles) SELECT count(*) FROM $contact_handle_extract),
            0
        ),
        ('tag_extract', 0, (SELECT count(*) FROM $tag_extract), 0),
        ('keyword_posts', 0, (WITH social_handles AS (FROM handles) SELECT count(*) FROM $keyword_posts), 0)
)
SELECT job_name, rows_before, rows_after, rows_after - rows_before + rows_removed AS rows_added, rows_removed
FROM counts
