"""Queries over the crawl's plan, request log and saved state."""
