"""Operators for crawl plans, fetched pages, catalogs and skip ledgers."""
