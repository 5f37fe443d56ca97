WITH counted AS (
    SELECT
        census::DATE AS census_day,
        contact_id_b AS constituency_id,
        count(DISTINCT contact_id_a) FILTER (
            (start_date IS NULL OR start_date <= census)
            AND (end_date > census OR (end_date IS NULL AND is_active = 1))
        ) AS headcount
    FROM links,
        generate_series(DATE '2021-01-01', DATE '2024-02-01', INTERVAL 1 MONTH) AS days (census)
    WHERE relationship_type_id = 16
    GROUP BY ALL
)
SELECT
    *,
    headcount - lag(headcount) OVER (PARTITION BY constituency_id ORDER BY census_day) AS net_change
FROM counted
