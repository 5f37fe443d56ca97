-- Depth is a running count of start and end tags, which suffices while the tags inside the
-- element are balanced. Of the entities in a link only the ampersand is decoded.
WITH pages AS (
    SELECT
        request_key,
        response_id,
        regexp_extract_all(body, '(?is)<!--.*?(?:-->|\z)|<script.*?(?:</script>|\z)|<[^>]*>|[^<]+')
            AS nodes
    FROM responses
    WHERE endpoint = 'profile' AND status = 200
),
nodes AS (
    SELECT response_id, generate_subscripts(nodes, 1) AS place, unnest(nodes) AS node FROM pages
),
parents AS (
    SELECT response_id, min(place) AS parent_place
    FROM nodes
    WHERE regexp_matches(
        node, '\A<\w[^>]*\s(?i:class)=["'']\s*col-sm-12\s+text-center\s+mt-0\s*["'']'
    )
    GROUP BY ALL
),
steps AS (
    SELECT
        *,
        CASE
            WHEN node LIKE '</%' THEN -1
            WHEN regexp_matches(node, '(?i)\A[^<]|\A<!|/>\z|\A<(script|br|hr|img|input)\b') THEN 0
            ELSE 1
        END AS step
    FROM nodes JOIN parents USING (response_id)
    WHERE place > parent_place
),
depths AS (
    SELECT *, sum(step) OVER (PARTITION BY response_id ORDER BY place) AS depth FROM steps
),
children AS (
    SELECT *
    FROM depths
    QUALIFY depth = step AND min(depth) OVER (PARTITION BY response_id ORDER BY place) >= 0
),
links AS (
    SELECT
        response_id,
        regexp_extract_all(node, '(?i)\A<\w[^>]*\shref=["'']([^"'']*)', 1)[1] AS href
    FROM children
    QUALIFY row_number() OVER (PARTITION BY response_id ORDER BY place) = 8
)
SELECT request_key, response_id, replace(href, '&amp;', '&') AS href
FROM pages LEFT JOIN links USING (response_id)
