"""Queries over the `sentences` and `service_calls` tables."""
