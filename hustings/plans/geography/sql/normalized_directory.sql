SELECT lower(regexp_replace(pcd, '\A[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+\z| ', '', 'g')) AS pcd, pcon
FROM postcode_directory
