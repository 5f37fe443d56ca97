WITH copies (table_name, cells) AS (
    SELECT 'contacts', to_json(source) FROM contacts AS source
    UNION ALL SELECT 'addresses', to_json(source) FROM addresses AS source
    UNION ALL SELECT 'links', to_json(source) FROM links AS source
    UNION ALL SELECT 'area_codes', to_json(source) FROM area_codes AS source
    UNION ALL SELECT 'social_handles', to_json(source) FROM social_handles AS source
    UNION ALL SELECT 'tag_definitions', to_json(source) FROM tag_definitions AS source
    UNION ALL SELECT 'tag_assignments', to_json(source) FROM tag_assignments AS source
    UNION ALL SELECT 'roster', to_json(source) FROM roster AS source
    UNION ALL SELECT 'twitter_handles', to_json(source) FROM $handle_extract AS source
),
headings AS (
    SELECT
        unnest(if(table_name = 'social_handles', [table_name, 'twitter_handles'], [table_name]))
            AS table_name,
        column_name,
        ordinal_position AS ordinal
    FROM information_schema.columns AS heading
    WHERE heading.table_name IN (
        'contacts', 'addresses', 'links', 'area_codes',
        'social_handles', 'tag_definitions', 'tag_assignments', 'roster'
    )
)
SELECT
    table_name,
    column_name,
    ordinal,
    count(cells) AS loaded_rows,
    count(cells) - count(cells ->> column_name) AS null_rows,
    count(DISTINCT cells ->> column_name) AS distinct_values
FROM headings LEFT JOIN copies USING (table_name)
GROUP BY ALL
