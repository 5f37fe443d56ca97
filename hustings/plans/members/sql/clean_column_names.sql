SELECT
    request_key,
    id,
    name AS namedisplayas,
    party_id AS latestpartyid,
    party_name AS latestpartyname,
    party_abbreviation AS latestpartyabbreviation,
    seat AS latesthousemembershipmembershipfrom,
    house_number AS latesthousemembershiphouse,
    start_date AS latesthousemembershipmembershipstartdate,
    end_date AS latesthousemembershipmembershipenddate
FROM $current_members
