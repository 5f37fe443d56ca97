WITH jobs AS (
    SELECT
        * EXCLUDE (member_number, job_kind),
        max(if(job_kind = 'committee', 0, 1)) AS frontbench_job_69
    FROM $join_jobs_roster
    GROUP BY ALL
)
SELECT
    row_number() OVER (
        ORDER BY
            entity_id,
            job_title_11 NULLS LAST,
            start_date_12 NULLS LAST,
            end_date_13 NULLS LAST,
            employer_govt_dept_committee_etc_14 NULLS LAST
    ) AS id,
    * EXCLUDE (frontbench_job_69),
    CASE
        WHEN start_date_12 <= DATE '2024-02-01' AND coalesce(end_date_13 > DATE '2024-02-01', true)
        THEN 1
        ELSE 0
    END AS is_current_job_67,
    frontbench_job_69
FROM jobs
