"""Postcode-to-constituency mapping, stored as effective-dated links between contacts."""
