WITH sitting AS $active_roster,
requests (endpoint, request_key) AS (
    SELECT 'member', number::VARCHAR FROM generate_series(1, 5000) AS probes (number)
    UNION SELECT 'member', member_number::VARCHAR FROM sitting
    UNION SELECT 'biography', member_number::VARCHAR FROM sitting
    UNION SELECT 'contact', id::VARCHAR FROM $current_members WHERE member_status = 'active'
    UNION SELECT 'profile', request_key FROM $name_slug
)
SELECT
    *,
    CASE endpoint
        WHEN 'member' THEN 'https://members.example/api/Members/' || request_key
        WHEN 'biography' THEN 'https://members.example/api/Members/' || request_key || '/Biography'
        WHEN 'contact' THEN 'https://members.example/api/Members/' || request_key || '/Contact'
        ELSE 'https://profiles.example/mp/' || request_key
    END AS url
FROM requests
WHERE request_key IS NOT NULL
