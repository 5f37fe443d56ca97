WITH weekly AS (SELECT *, date_trunc('week', post_day)::DATE AS week_start FROM $annotated_posts),
calendar AS (
    SELECT unnest(generate_series(min(week_start), max(week_start), INTERVAL 7 DAY))::DATE
        AS week_start
    FROM weekly
),
searched (phrase) AS (
    VALUES
        ('electric vehicles'),
        ('electric vehicle'),
        ('electric car'),
        ('range anxiety'),
        ('charge point'),
        ('ev charging')
),
counts AS (
    SELECT phrase, week_start, count(DISTINCT tweet_id) AS matching_posts
    FROM (SELECT * FROM searched, calendar)
    LEFT JOIN (SELECT *, unnest(phrases) AS phrase FROM weekly) USING (phrase, week_start)
    GROUP BY ALL
),
compared AS (
    SELECT *, if(count(*) OVER earlier = 8, avg(matching_posts) OVER earlier, NULL) AS baseline
    FROM counts
    WINDOW earlier AS (
        PARTITION BY phrase ORDER BY week_start ROWS BETWEEN 8 PRECEDING AND 1 PRECEDING
    )
)
SELECT *, coalesce(matching_posts >= 5 AND matching_posts > 2 * baseline, false) AS is_spike
FROM compared
