SELECT * REPLACE (
    replace(contact_sub_type, ' ', '') AS contact_sub_type,
    replace(twitter_handle_9, ' ', '') AS twitter_handle_9
)
FROM (SELECT DISTINCT * FROM $cross_gate WHERE replace(twitter_handle_9, ' ', '') <> '')
