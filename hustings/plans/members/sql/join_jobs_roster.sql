SELECT
    member_number,
    entity_id,
    title AS job_title_11,
    start_date AS start_date_12,
    end_date AS end_date_13,
    remark AS employer_govt_dept_committee_etc_14,
    job_kind
FROM (SELECT DISTINCT entity_id, member_number FROM $active_roster)
JOIN $titled_jobs AS job ON request_key = member_number::VARCHAR
