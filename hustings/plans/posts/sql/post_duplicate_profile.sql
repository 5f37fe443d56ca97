WITH ids AS (SELECT tweet_id, count(*) AS versions FROM $distinct_rows GROUP BY ALL)
SELECT
    total_rows,
    distinct_rows,
    total_rows - distinct_rows AS duplicate_rows,
    (SELECT count(*) FROM ids) AS distinct_ids,
    (SELECT count(*) FROM ids WHERE versions > 1) AS conflicting_ids
FROM $duplicate_profile
