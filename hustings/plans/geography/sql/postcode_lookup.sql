SELECT pcd, entity_id
FROM $normalized_directory JOIN area_codes ON pcon = ons_code_7
