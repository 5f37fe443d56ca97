WITH reached AS (
    SELECT
        id,
        contact_id,
        addresses.postal_code,
        postcode,
        count(pcd) AS listings,
        count(DISTINCT entity_id) AS constituencies,
        min(entity_id) AS constituency
    FROM addresses
    JOIN $normalize_postcode AS normalized USING (id)
    LEFT JOIN $normalized_directory AS directory ON pcd = postcode
    LEFT JOIN area_codes ON ons_code_7 = pcon
    GROUP BY ALL
)
SELECT
    id,
    contact_id,
    postcode,
    CASE
        WHEN postal_code IS NULL THEN 'no_postcode'
        WHEN postal_code ILIKE 'SW1%' THEN 'excluded'
        WHEN contact_id IS NULL THEN 'no_contact'
        WHEN listings = 0 THEN 'unknown_postcode'
        WHEN constituencies = 0 THEN 'unknown_area'
        WHEN constituencies > 1 THEN 'ambiguous'
        ELSE 'resolved'
    END AS outcome,
    if(outcome = 'resolved', constituency, NULL) AS constituency_id
FROM reached
