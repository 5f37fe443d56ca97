-- The fixed pairs among the term occurrences in the enclosing statement's table "words".
WITH counts AS (SELECT term, count(*) AS n FROM words GROUP BY ALL),
neighbours AS (
    SELECT earlier.term AS first_term, later.term AS second_term, count(*) AS n
    FROM words AS earlier
    JOIN (SELECT * REPLACE (place - 1 AS place) FROM words) AS later
        USING (tweet_id, posted_at, text, user_name, place)
    GROUP BY ALL
),
tallies AS (
    SELECT neighbours.*, one.n AS a, other.n AS b, (SELECT count(*) FROM words) AS total
    FROM neighbours
    JOIN counts AS one ON one.term = first_term
    JOIN counts AS other ON other.term = second_term
),
parts AS (
    SELECT
        first_term,
        second_term,
        n,
        unnest([2, 2, -2, -2]) AS factor,
        unnest([n, b - n, n, b - n]) AS k,
        unnest([a, total - a, a, total - a]) AS m,
        unnest([n / a, (b - n) / (total - a), b / total, b / total]) AS x
    FROM tallies
    WHERE n * total > a * b AND total NOT IN (a, b)
)
SELECT
    first_term,
    second_term,
    n,
    sum(factor * (k * ln(greatest(x, 1e-10)) + (m - k) * ln(greatest(1 - x, 1e-10)))) AS score
FROM parts
GROUP BY ALL
HAVING score > 30
