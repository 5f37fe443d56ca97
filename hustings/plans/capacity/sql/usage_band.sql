SELECT
    host,
    mount,
    reported_at,
    max(line.used_pct) AS used_pct,
    CASE
        WHEN max(line.used_pct) < 60 THEN 'ok'
        WHEN max(line.used_pct) < 80 THEN 'recommended'
        ELSE 'required'
    END AS band
FROM $parse_usage AS line
WHERE line.used_pct IS NOT NULL
GROUP BY host, mount, reported_at
