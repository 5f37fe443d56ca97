"""Social post monitoring: phrase search, word clouds, and author and topic analysis."""
