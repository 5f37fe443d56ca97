SELECT * FROM $annotated_posts AS post JOIN $handle_holders AS holder USING (handle)
