"""Predefined queries over a folder of Parquet tables; each takes `(spark, data_dir)` and returns a DataFrame.

Queries that write data use a new scratch folder. To keep the outputs, call the job in `webtally.plans` or
`webtally.streaming` with your own output path. Queries that can be expressed in SQL have an equivalent
DuckDB SQL constant next to them, and the tests check that both return the same result.
"""
