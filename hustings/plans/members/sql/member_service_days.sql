WITH days AS (
    SELECT DISTINCT
        request_key,
        job_kind,
        unnest(range(start_date - DATE '1970-01-01', served_until - DATE '1970-01-01')) AS day
    FROM $terms_served
),
islands AS (
    SELECT *, day - row_number() OVER (PARTITION BY request_key, job_kind ORDER BY day) AS island
    FROM days
),
stretches AS (
    SELECT request_key, job_kind, island, count(*) AS length FROM islands GROUP BY ALL
)
SELECT
    request_key,
    job_kind,
    sum(length)::BIGINT AS service_days,
    count(*) AS spells,
    max(length) AS longest_spell_days
FROM stretches
GROUP BY ALL
