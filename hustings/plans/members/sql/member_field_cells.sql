-- A cell per current member document and path that leads to a value in any document of its status.
WITH RECURSIVE documents AS MATERIALIZED (
    SELECT member.request_key, member_status, value AS document
    FROM $current_members AS member JOIN $parsed_responses USING (response_id)
),
fields (request_key, member_status, column_name, content) AS (
    SELECT request_key, member_status, NULL::VARCHAR, document FROM documents
    UNION ALL
    SELECT request_key, member_status, concat_ws('.', column_name, name), content -> name
    FROM (SELECT *, unnest(json_keys(content)) AS name FROM fields)
),
cells AS (
    SELECT * EXCLUDE (content), content ->> '$$' AS cell_value
    FROM fields
    WHERE json_type(content) IS DISTINCT FROM 'OBJECT'
)
SELECT request_key, member_status, column_name, cell_value
FROM documents
JOIN (SELECT DISTINCT member_status, column_name FROM cells) USING (member_status)
LEFT JOIN cells USING (request_key, member_status, column_name)
