SELECT
    *,
    CASE
        WHEN regexp_full_match(parliament_api_number_68, ' *[0-9]{1,18}(\.0+)? *')
        THEN split_part(trim(parliament_api_number_68, ' '), '.', 1)::BIGINT
    END AS member_number,
    coalesce(lower(rtrim(active_or_former_member__64, ' ')) = 'active', false) AS says_active
FROM roster
