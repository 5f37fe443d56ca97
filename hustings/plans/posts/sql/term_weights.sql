SELECT term, n, n / max(n) OVER () AS weight FROM $term_frequency ORDER BY n DESC, term LIMIT 200
