WITH latest AS (
    SELECT *, count(*) OVER fetches AS attempts
    FROM responses JOIN $response_validation AS judged USING (response_id, endpoint, request_key)
    WINDOW fetches AS (PARTITION BY endpoint, request_key)
    QUALIFY response_id = max(response_id) OVER fetches
)
SELECT
    endpoint,
    request_key,
    url,
    CASE
        WHEN response_id IS NULL THEN 'never'
        WHEN status IS NULL OR status NOT IN (200, 404) THEN 'failed'
        WHEN status = 200 AND verdict <> 'ok' THEN 'unusable'
        WHEN fetched_at < TIMESTAMPTZ '2023-11-01 00:00:00+00' THEN 'stale'
    END AS reason,
    coalesce(attempts, 0) AS attempts,
    status AS last_status
FROM $request_manifest AS request LEFT JOIN latest USING (endpoint, request_key)
WHERE reason IS NOT NULL
