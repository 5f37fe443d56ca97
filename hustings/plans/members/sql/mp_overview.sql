WITH mps AS (
    SELECT entity_id, min(member_number) AS member_number FROM $active_roster GROUP BY ALL
),
parties AS (SELECT DISTINCT mp_id AS member_number, name AS party_name FROM $member_parties),
emails AS (
    SELECT mp_id AS member_number, min(nullif(email, '')) AS email
    FROM $member_contacts
    GROUP BY ALL
),
handles AS (
    SELECT entity_id, min(nullif(replace(twitter_handle_9, ' ', ''), '')) AS handle
    FROM $refresh_handles
    GROUP BY ALL
),
jobs AS (
    SELECT
        entity_id,
        count(*) AS job_count,
        first(job_title_11 ORDER BY start_date_12 DESC, job_title_11)
            FILTER (job_title_11 IS NOT NULL AND start_date_12 IS NOT NULL) AS latest_job
    FROM $job_history
    GROUP BY ALL
)
SELECT
    entity_id,
    display_name,
    member_number,
    party_name,
    email,
    handle,
    coalesce(job_count, 0) AS job_count,
    latest_job
FROM mps
JOIN contacts ON id = entity_id
LEFT JOIN parties USING (member_number)
LEFT JOIN emails USING (member_number)
LEFT JOIN handles USING (entity_id)
LEFT JOIN jobs USING (entity_id)
