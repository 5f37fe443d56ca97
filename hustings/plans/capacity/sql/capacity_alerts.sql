SELECT
    *,
    CASE
        WHEN used_pct < 60 THEN 'ok'
        WHEN used_pct < 80 THEN 'recommended'
        WHEN used_pct >= 80 THEN 'required'
    END AS band,
    printf('%s on %s is %d%% full: ', mount, host, used_pct)
        || printf('%s of %s taken, %s left. ', used, size, free)
        || CASE band
            WHEN 'ok' THEN 'Nothing needs doing.'
            WHEN 'recommended' THEN 'Plan to add or clear space.'
            WHEN 'required' THEN 'Add or clear space now, before writes start to fail.'
        END AS message
FROM $parse_usage
