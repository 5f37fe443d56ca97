"""Flatten fetched legislator documents into member, party, contact and job tables."""
