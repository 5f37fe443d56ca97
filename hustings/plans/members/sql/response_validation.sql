SELECT
    response_id,
    endpoint,
    request_key,
    CASE
        WHEN status IS NULL THEN 'no_answer'
        WHEN status <> 200 THEN 'http_error'
        WHEN coalesce(body, '') = '' THEN 'empty'
        WHEN endpoint = 'profile' THEN 'ok'
        WHEN document IS NULL THEN 'invalid_json'
        WHEN coalesce(json_type(value), 'NULL') = 'NULL' THEN 'no_value'
        ELSE 'ok'
    END AS verdict,
    is_current
FROM $parsed_responses
