SELECT * REPLACE (
    CASE
        WHEN end_date < DATE '2024-02-01' AND id IN (SELECT id FROM $links_in_scope) THEN 0
        ELSE is_active
    END AS is_active
)
FROM links
