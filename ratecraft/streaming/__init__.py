"""Streaming jobs over arriving snapshots and reservations."""
