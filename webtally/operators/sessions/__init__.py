"""Operators over the shop's session table, which has one row per hit and product."""
