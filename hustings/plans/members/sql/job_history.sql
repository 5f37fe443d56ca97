SELECT * REPLACE (NULL::INTEGER AS is_current_job_67, NULL::INTEGER AS frontbench_job_69)
FROM $job_flags
