SELECT
    request_key,
    id,
    name AS nameDisplayAs,
    party_id AS latestParty_id,
    party_name AS latestParty_name,
    party_abbreviation AS latestParty_abbreviation,
    seat AS latestHouseMembership_membershipFrom,
    house_number AS latestHouseMembership_house,
    start_date AS latestHouseMembership_membershipStartDate,
    end_date AS latestHouseMembership_membershipEndDate
FROM $current_members
