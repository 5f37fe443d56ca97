WITH lists (job_kind, field) AS (
    VALUES
        ('government', '/governmentPosts'),
        ('opposition', '/oppositionPosts'),
        ('committee', '/committeeMemberships')
),
entries AS (
    SELECT request_key, job_kind, unnest(json_extract(json_extract(value, field), '$$[*]')) AS entry
    FROM $parsed_responses AS response, lists
    WHERE endpoint = 'biography' AND is_current
)
SELECT
    request_key,
    job_kind,
    entry ->> '/id' AS office_id,
    entry ->> '/name' AS name,
    try_cast(regexp_extract(entry ->> '/startDate', '\A\d{4}-\d\d-\d\d') AS DATE) AS start_date,
    try_cast(regexp_extract(entry ->> '/endDate', '\A\d{4}-\d\d-\d\d') AS DATE) AS end_date,
    entry ->> '/additionalInfo' AS remark
FROM entries
WHERE json_type(entry) <> 'NULL'
