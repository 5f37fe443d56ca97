SELECT
    id,
    postal_code,
    lower(regexp_replace(postal_code, '\A[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+\z| ', '', 'g')) AS postcode
FROM addresses
