WITH holders AS (
    SELECT
        lower(trim(latesthousemembershipmembershipfrom, ' ')) AS seat,
        count(DISTINCT id) AS claimants,
        first(
            {'id': id, 'name': namedisplayas, 'party': latestpartyname}
            ORDER BY latesthousemembershipmembershipstartdate DESC NULLS LAST, request_key
        ) AS mp
    FROM $member_directory
    WHERE member_status = 'active' AND latesthousemembershiphouse = 'Commons'
        AND id IS NOT NULL AND seat <> ''
    GROUP BY ALL
),
emails AS (SELECT mp_id, min(email) AS email FROM $member_contacts WHERE email <> '' GROUP BY ALL)
SELECT DISTINCT
    contact_id_a AS contact_id,
    contact_id_b AS constituency_id,
    place.display_name AS constituency_name,
    coalesce(claimants, 0) AS claimants,
    mp.id AS mp_id,
    mp.name AS mp_name,
    mp.party AS party_name,
    email
FROM $current_links AS link
JOIN contacts AS person ON person.id = contact_id_a AND person.is_deleted = 0
LEFT JOIN contacts AS place ON place.id = contact_id_b
LEFT JOIN holders ON seat = lower(trim(place.display_name, ' '))
LEFT JOIN emails ON emails.mp_id = mp.id
