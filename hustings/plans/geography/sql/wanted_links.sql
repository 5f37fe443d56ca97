SELECT contact_id AS contact_id_a, entity_id AS contact_id_b, count(*) AS matches
FROM $drop_null_rows
GROUP BY ALL
