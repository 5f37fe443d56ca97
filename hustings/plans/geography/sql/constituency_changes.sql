SELECT * EXCLUDE (address_id) REPLACE (
    if(change_kind = 'close', start_date, DATE '2024-02-01') AS start_date,
    if(change_kind = 'close', DATE '2024-02-01', end_date) AS end_date
)
FROM $undated_changes
