SELECT
    *,
    if(name LIKE '%Committee%', 'Member of ' || name, name) AS as_member,
    if(remark = 'Chaired', replace(as_member, 'Member of ', 'Chair of '), as_member) AS title
FROM $combine_job_arrays
