WITH given AS (
    SELECT *, count(*) OVER (PARTITION BY tag_id) AS tagged
    FROM (SELECT DISTINCT entity_id, tag_id, name FROM $join_tags)
    WHERE entity_id IN (SELECT id FROM contacts WHERE is_deleted = 0)
),
pairs AS (
    SELECT
        a.tag_id AS tag_a,
        b.tag_id AS tag_b,
        a.name AS name_a,
        b.name AS name_b,
        a.tagged AS contacts_a,
        b.tagged AS contacts_b,
        count(*) AS contacts_both
    FROM given AS a JOIN given AS b ON a.entity_id = b.entity_id AND a.tag_id < b.tag_id
    GROUP BY ALL
)
SELECT
    *,
    contacts_both * (SELECT count(DISTINCT entity_id) FROM given)
        / (contacts_a * contacts_b) AS lift
FROM pairs
