"""Warehouse extracts, data quality checks and network analysis for the contact database."""
