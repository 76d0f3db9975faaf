"""CLI entry point for `python -m webtally`."""

from webtally.cli import main

main()
