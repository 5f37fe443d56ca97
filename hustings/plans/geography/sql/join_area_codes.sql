SELECT pcd, pcon, entity_id
FROM postcode_directory JOIN area_codes ON pcon = ons_code_7
