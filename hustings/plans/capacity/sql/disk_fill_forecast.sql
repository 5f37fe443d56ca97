WITH timed AS (
    SELECT
        *,
        (epoch_us(reported_at) - max(epoch_us(reported_at)) OVER (PARTITION BY host, mount))
            / 86400e6 AS days
    FROM $usage_band
),
fits AS (
    SELECT
        host,
        mount,
        count(*) AS readings,
        regr_slope(used_pct, days) AS slope_per_day,
        regr_intercept(used_pct, days) AS fitted_pct
    FROM timed
    GROUP BY ALL
)
SELECT
    *,
    CASE
        WHEN fitted_pct >= 80 - 5e-10 THEN 0
        WHEN slope_per_day > 0.01 + 5e-10 THEN (80 - fitted_pct) / slope_per_day
    END AS days_to_required
FROM fits
WHERE readings >= 3
