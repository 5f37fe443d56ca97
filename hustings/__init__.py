"""Spark jobs that enrich a campaign's contact database and analyse what its contacts post."""

__version__ = "0.1.0"
