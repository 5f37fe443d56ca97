SELECT
    *,
    max(used_pct) OVER file_system AS peak_pct,
    min(reported_at) FILTER (used_pct >= 80) OVER file_system AS first_required_at
FROM $usage_band
WINDOW file_system AS (PARTITION BY host, mount)
QUALIFY reported_at = max(reported_at) OVER file_system
