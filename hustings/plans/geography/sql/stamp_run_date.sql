WITH wanted AS $wanted_links,
linked AS $current_links,
closed AS (
    SELECT *
    FROM linked
    SEMI JOIN wanted USING (contact_id_a)
    ANTI JOIN wanted AS same USING (contact_id_a, contact_id_b)
),
inherited AS (
    SELECT * FROM closed QUALIFY id = max(id) OVER (PARTITION BY contact_id_a)
),
missing AS (
    SELECT * FROM wanted ANTI JOIN linked USING (contact_id_a, contact_id_b)
)
SELECT * REPLACE (0 AS is_active, DATE '2024-02-01' AS end_date) FROM closed
UNION ALL
SELECT
    (SELECT coalesce(max(id), 0) FROM links)
        + row_number() OVER (ORDER BY contact_id_a, missing.contact_id_b),
    contact_id_a,
    missing.contact_id_b,
    16,
    DATE '2024-02-01',
    end_date,
    1,
    description,
    0,
    0,
    NULL
FROM missing LEFT JOIN inherited USING (contact_id_a)
