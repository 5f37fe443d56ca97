SELECT * FROM $matching_term_counts
