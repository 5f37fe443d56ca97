WITH sent AS (
    SELECT DISTINCT host, make_timestamp(epoch_us(reported_at))::DATE AS sent_on FROM disk_reports
),
calendar AS (
    SELECT unnest(generate_series(min(sent_on), max(sent_on), INTERVAL 1 DAY))::DATE AS report_day
    FROM sent
),
known AS (
    SELECT DISTINCT report_day, host FROM calendar JOIN sent ON sent_on <= report_day
),
worst AS (
    SELECT host, make_timestamp(epoch_us(reported_at))::DATE AS report_day, max(used_pct) AS pct
    FROM $usage_band
    GROUP BY ALL
)
SELECT
    report_day,
    count(*) FILTER (pct < 60) AS hosts_ok,
    count(*) FILTER (pct BETWEEN 60 AND 79) AS hosts_recommended,
    count(*) FILTER (pct >= 80) AS hosts_required,
    count(*) FILTER (pct IS NULL) AS hosts_silent
FROM known LEFT JOIN worst USING (host, report_day)
GROUP BY ALL
