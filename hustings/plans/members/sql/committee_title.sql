SELECT request_key, name, remark, if(name LIKE '%Committee%', 'Member of ' || name, name) AS title
FROM $combine_job_arrays
