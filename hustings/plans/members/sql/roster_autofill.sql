WITH findings AS MATERIALIZED $roster_reconciliation,
newcomers AS (
    SELECT
        request_key,
        name,
        (SELECT if(count(*) = 1, min(id), NULL) FROM $filter_equals WHERE display_name = name) AS known_id
    FROM findings JOIN $current_members USING (request_key)
    WHERE finding = 'missing_from_roster'
        AND house = 'Commons'
        AND regexp_full_match(request_key, '[1-9][0-9]{0,17}')
)
SELECT
    roster.id,
    roster.entity_id,
    parliament_api_number_68,
    CASE finding
        WHEN 'now_former' THEN 'Former'
        WHEN 'now_active' THEN 'Active'
        ELSE active_or_former_member__64
    END AS active_or_former_member__64,
    display_name,
    coalesce(finding, 'kept') AS change_kind
FROM roster
LEFT JOIN contacts ON contacts.id = roster.entity_id
LEFT JOIN findings ON roster_id = roster.id AND finding IN ('now_former', 'now_active')
UNION ALL
SELECT
    (SELECT coalesce(max(id), 0) FROM roster) + row_number() OVER (ORDER BY request_key::BIGINT),
    coalesce(
        known_id,
        (SELECT coalesce(max(id), 0) FROM (SELECT id FROM contacts UNION SELECT entity_id FROM roster))
            + row_number() OVER (PARTITION BY known_id ORDER BY request_key::BIGINT)
    ),
    request_key,
    'Active',
    name,
    if(known_id IS NULL, 'new_contact', 'new_row')
FROM newcomers
