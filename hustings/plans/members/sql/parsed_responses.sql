-- Every response with its body as a JSON object, if it is one, and that object's value.
SELECT
    *,
    CASE WHEN json_valid(body) AND regexp_matches(body, '\A\s*\{') THEN body END AS document,
    json_extract(document, '/value') AS value,
    coalesce(
        response_id = max(response_id) FILTER (status = 200)
            OVER (PARTITION BY endpoint, request_key),
        false
    ) AS is_current
FROM responses
