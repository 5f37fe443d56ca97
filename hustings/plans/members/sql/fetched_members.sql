-- The fields of every usable member response.
SELECT
    response_id,
    request_key,
    fetched_at,
    is_current,
    CASE
        WHEN json_type(value, '/id') LIKE '%BIGINT' THEN try_cast(value ->> '/id' AS BIGINT)
    END AS id,
    value ->> '/nameDisplayAs' AS name,
    json_type(value, '/latestParty') <> 'NULL' AS has_party,
    CASE
        WHEN json_type(value, '/latestParty/id') LIKE '%BIGINT'
        THEN try_cast(value ->> '/latestParty/id' AS BIGINT)
    END AS party_id,
    value ->> '/latestParty/name' AS party_name,
    value ->> '/latestParty/abbreviation' AS party_abbreviation,
    value ->> '/latestHouseMembership/membershipFrom' AS seat,
    CASE
        WHEN json_type(value, '/latestHouseMembership/house') LIKE '%BIGINT'
        THEN try_cast(value ->> '/latestHouseMembership/house' AS INTEGER)
    END AS house_number,
    if(house_number = 1, 'Commons', 'Lords') AS house,
    value ->> '/latestHouseMembership/membershipStartDate' AS start_date,
    value ->> '/latestHouseMembership/membershipEndDate' AS end_date,
    if(end_date IS NULL, 'active', 'former') AS member_status
FROM $parsed_responses
WHERE endpoint = 'member' AND status = 200 AND json_type(value) = 'OBJECT'
