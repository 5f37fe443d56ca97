SELECT * FROM $tracked_matches
