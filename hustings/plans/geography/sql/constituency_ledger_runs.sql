WITH first_run AS (
    SELECT * FROM $eligible_addresses WHERE entered_at < TIMESTAMPTZ '2023-01-01 00:00:00+00'
),
handled AS (
    SELECT DATE '2023-01-01' AS run_date, id AS address_id FROM first_run
    UNION ALL
    SELECT DATE '2024-02-01', id FROM $eligible_addresses ANTI JOIN first_run USING (contact_id)
)
SELECT * EXCLUDE (address_id) REPLACE (
    if(change_kind = 'close', start_date, run_date) AS start_date,
    if(change_kind = 'close', run_date, end_date) AS end_date
)
FROM handled JOIN $undated_changes USING (address_id)
