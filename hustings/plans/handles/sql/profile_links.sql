SELECT request_key, href, handle
FROM $handle_from_url
QUALIFY response_id = max(response_id) OVER (PARTITION BY request_key)
