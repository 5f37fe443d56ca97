SELECT
    *,
    CASE
        WHEN split_part(href, '.', 1) = 'https://twitter' THEN regexp_extract(href, '[^./]*\z')
    END AS handle
FROM $extract_profile_links
