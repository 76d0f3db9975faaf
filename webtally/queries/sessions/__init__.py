"""Queries over the shop's `session_hits` and `session_exports` tables."""
