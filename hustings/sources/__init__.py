"""I/O for input tables, files, the SQL database, the warehouse and scratch space."""
