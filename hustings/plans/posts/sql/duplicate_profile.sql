SELECT
    count(*) AS total_rows,
    (SELECT count(*) FROM $distinct_rows) AS distinct_rows,
    4 AS column_count
FROM posts
