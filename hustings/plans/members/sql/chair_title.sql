SELECT request_key, name, remark, title FROM $titled_jobs
