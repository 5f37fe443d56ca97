SELECT *, least(coalesce(end_date, DATE '2024-02-01'), DATE '2024-02-01') AS served_until
FROM $combine_job_arrays
WHERE start_date < served_until
