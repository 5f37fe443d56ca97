SELECT
    request_key,
    if(latesthousemembershipmembershipenddate IS NULL, 'active', 'former') AS member_status,
    * EXCLUDE (request_key) REPLACE (
        if(latesthousemembershiphouse = 1, 'Commons', 'Lords') AS latesthousemembershiphouse
    )
FROM $clean_column_names
