WITH outcomes AS (
    SELECT DISTINCT
        request_key,
        CASE
            WHEN request_key NOT IN (
                SELECT request_key FROM $parsed_responses
                WHERE endpoint = 'biography' AND is_current AND json_type(value) = 'OBJECT'
            ) THEN 'no_biography'
            WHEN request_key NOT IN (SELECT request_key FROM $combine_job_arrays) THEN 'no_jobs'
            WHEN request_key IN (SELECT member_number::VARCHAR FROM $active_roster) THEN 'found'
            ELSE 'not_sitting'
        END AS outcome
    FROM responses
    WHERE endpoint IN ('member', 'biography')
)
SELECT request_key, outcome, coalesce(id, 0) AS id, job.* EXCLUDE (member_number, id)
FROM outcomes LEFT JOIN $job_history_per_member AS job ON request_key = member_number::VARCHAR
