WITH known AS $postcode_lookup,
mistyped AS (
    SELECT postcode, count(*) AS address_count
    FROM $normalize_postcode AS typed ANTI JOIN known ON pcd = postcode
    WHERE postcode <> ''
    GROUP BY ALL
),
near AS (
    SELECT DISTINCT postcode, pcd, entity_id
    FROM mistyped
    JOIN known ON abs(length(pcd) - length(postcode)) <= 1,
        generate_series(0, length(postcode)) AS places (same)
    WHERE left(pcd, same) = left(postcode, same) AND (
        substr(pcd, same + 2) IN (substr(postcode, same + 1), substr(postcode, same + 2))
        OR substr(pcd, same + 1) = substr(postcode, same + 2)
    )
)
SELECT
    postcode,
    address_count,
    count(DISTINCT pcd) AS candidates,
    if(count(DISTINCT pcd) = 1, min(pcd), NULL) AS suggestion,
    if(count(DISTINCT entity_id) = 1, min(entity_id), NULL) AS constituency_id
FROM mistyped LEFT JOIN near USING (postcode)
GROUP BY postcode, address_count
