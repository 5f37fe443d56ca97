SELECT * FROM $handle_extract
