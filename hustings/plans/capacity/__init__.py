"""Server disk capacity analysis, based on the usage reports sent by each host."""
