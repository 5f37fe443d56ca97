SELECT
    (SELECT count(*) FROM $handle_extract) AS handle_rows,
    (SELECT count(*) FROM $contact_handle_extract) AS contact_rows,
    (SELECT count(*) FROM $tag_extract) AS tag_rows
