SELECT
    request_key,
    entry ->> '/type' AS type,
    entry ->> '/line1' AS line1,
    entry ->> '/postcode' AS postcode,
    entry ->> '/email' AS email
FROM $parsed_responses AS response, unnest(json_extract(value, '$$[*]')) AS entries (entry)
WHERE endpoint = 'contact' AND is_current AND json_type(entry) <> 'NULL'
