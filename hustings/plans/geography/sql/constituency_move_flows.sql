WITH steps AS (
    SELECT *, lag(contact_id_b) OVER stays AS earlier_home, lag(start_date) OVER stays AS since
    FROM links
    WHERE relationship_type_id = 16 AND start_date IS NOT NULL
    WINDOW stays AS (PARTITION BY contact_id_a ORDER BY start_date, id)
)
SELECT
    year(start_date)::INTEGER AS move_year,
    earlier_home AS from_constituency,
    contact_id_b AS to_constituency,
    count(*) AS moves,
    count(DISTINCT contact_id_a) AS movers,
    avg(start_date - since) AS mean_stay_days
FROM steps
WHERE earlier_home <> contact_id_b
GROUP BY ALL
