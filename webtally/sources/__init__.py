"""I/O for input tables, incoming CSV files, stored results and HTTP."""
