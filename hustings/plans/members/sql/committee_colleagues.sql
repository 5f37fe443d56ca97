WITH seats AS (SELECT * FROM $terms_served WHERE job_kind = 'committee')
SELECT
    a.request_key AS member_a,
    b.request_key AS member_b,
    count(DISTINCT office_id) AS committees,
    min(greatest(a.start_date, b.start_date)) AS first_day,
    max(least(a.served_until, b.served_until)) - 1 AS last_day
FROM seats AS a JOIN seats AS b USING (office_id)
WHERE a.request_key < b.request_key
    AND a.start_date < b.served_until
    AND b.start_date < a.served_until
GROUP BY ALL
