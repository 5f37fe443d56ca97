SELECT
    contact_id_a,
    wanted.contact_id_b,
    matches,
    link.contact_id_b AS linked_to,
    start_date,
    end_date,
    description,
    count(*) AS links
FROM $wanted_links AS wanted
JOIN $current_links AS link USING (contact_id_a)
GROUP BY ALL
