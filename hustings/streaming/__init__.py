"""Streaming jobs that incrementally update stored tables.

Each job takes a streaming DataFrame and a checkpoint location and returns the running query.
Restarting from the same checkpoint neither loses nor duplicates rows, and results are independent
of arrival order and micro-batch boundaries.
"""
