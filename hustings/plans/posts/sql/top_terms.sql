SELECT term, n, n / max(n) OVER () AS weight
FROM $matching_term_counts
ORDER BY n DESC, term
LIMIT 200
