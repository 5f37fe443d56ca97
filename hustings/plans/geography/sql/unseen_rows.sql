SELECT *
FROM $eligible_addresses AS address
WHERE NOT EXISTS (
    SELECT 1
    FROM $eligible_addresses AS handled
    WHERE handled.contact_id = address.contact_id
        AND handled.entered_at < TIMESTAMPTZ '2023-11-01 00:00:00+00'
)
