WITH updates AS $stamp_run_date
SELECT * FROM links ANTI JOIN updates USING (id)
UNION ALL
SELECT * FROM updates
