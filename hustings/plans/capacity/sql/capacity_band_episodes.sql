WITH numbered AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY host, mount ORDER BY reported_at)
            - row_number() OVER (PARTITION BY host, mount, band ORDER BY reported_at) AS island
    FROM $usage_band
)
SELECT
    host,
    mount,
    min(reported_at) AS first_at,
    max(reported_at) AS last_at,
    band,
    count(*) AS readings,
    max(used_pct) AS peak_pct,
    lead(band) OVER (PARTITION BY host, mount ORDER BY min(reported_at)) AS next_band
FROM numbered
GROUP BY host, mount, band, island
