SELECT * FROM posts WHERE lower(user_name) IN (SELECT handle FROM $handle_holders)
