WITH filled AS (
    UNPIVOT (SELECT count(nullif(COLUMNS(*)::VARCHAR, '')) FROM links)
    ON COLUMNS(*) INTO NAME column_name VALUE filled_rows
),
declared (ordinal, column_name, kind) AS (
    VALUES
        (1, 'id', 'integer'),
        (2, 'contact_id_a', 'integer'),
        (3, 'contact_id_b', 'integer'),
        (4, 'relationship_type_id', 'integer'),
        (5, 'start_date', 'date'),
        (6, 'end_date', 'date'),
        (7, 'is_active', 'integer'),
        (8, 'description', 'text'),
        (9, 'is_permission_a_b', 'integer'),
        (10, 'is_permission_b_a', 'integer'),
        (11, 'case_id', 'integer')
)
SELECT
    column_name,
    ordinal,
    if(filled_rows = 0, 'text', kind) AS detected_kind,
    filled_rows,
    (SELECT count(*) FROM links) AS loaded_rows
FROM declared JOIN filled USING (column_name)
