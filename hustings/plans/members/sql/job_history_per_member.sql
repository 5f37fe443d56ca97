SELECT
    member_number,
    row_number() OVER (
        PARTITION BY member_number
        ORDER BY
            entity_id,
            job_title_11 NULLS LAST,
            start_date_12 NULLS LAST,
            end_date_13 NULLS LAST,
            employer_govt_dept_committee_etc_14 NULLS LAST
    ) AS id,
    * EXCLUDE (member_number)
FROM (SELECT DISTINCT * EXCLUDE (job_kind) FROM $join_jobs_roster)
