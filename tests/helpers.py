"""Helpers for building small test inputs and comparing results."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from webtally.schemas import SESSION_TYPES
from webtally.sources.files import Folder

# Disable adaptive partition coalescing and automatic broadcast joins.
LARGE_SCALE_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}

TABLE_SCHEMAS = {
    "session_hits": ", ".join(
        f"{name} {dtype.replace('double', 'bigint')}"
        for name, dtype in SESSION_TYPES.items()
    ),
    "session_exports": "file_name string, delivered_at timestamp_ntz, content string",
    "crawl_plan": "site string, level int, max_page int",
    "page_responses": "fetch_id bigint, site string, url string, fetched_at timestamp_ntz, status int,"
    " error string, elapsed_ms int, body string",
    "redirect_hops": "url string, target string, status int, seen_at timestamp_ntz",
    "saved_catalog": "site string, level int, title string, link string",
    "catalog_progress": "site string, level int, line_no int, title string, link string",
    "skip_ledgers": "site string, content string",
    "sentences": "sentence_id bigint, submitted_at timestamp_ntz, text string",
    "service_calls": "call_id bigint, sentence_id bigint, called_at timestamp_ntz, status int, error string,"
    " elapsed_ms int",
}


def create_arrow_table(schema: str, records: Iterable[dict | tuple]) -> pa.Table:
    """Build an Arrow table from tuples or dicts (missing fields become null). `schema` is DDL or a table name."""
    arrow_schema = to_arrow_schema(
        StructType.fromDDL(TABLE_SCHEMAS.get(schema, schema))
    )
    return pa.Table.from_pylist(
        [
            r if isinstance(r, dict) else dict(zip(arrow_schema.names, r))
            for r in records
        ],
        arrow_schema,
    )


def create_df(
    spark: SparkSession, schema: str, records: Iterable[dict | tuple]
) -> DataFrame:
    return spark.createDataFrame(
        create_arrow_table(schema, records), TABLE_SCHEMAS.get(schema, schema)
    )


def create_hits_df(
    spark: SparkSession, columns: str, records: Iterable[tuple]
) -> DataFrame:
    """Create a raw `session_hits` DataFrame with only the given columns populated."""
    return create_df(
        spark,
        "session_hits",
        [dict(zip(columns.split(), record, strict=True)) for record in records],
    )


def write_tables(output_dir: Path, **tables: Iterable[dict | tuple]) -> str:
    """Write every table to `output_dir` as Parquet. Tables that aren't provided are written empty."""
    for name in TABLE_SCHEMAS:
        pq.write_table(
            create_arrow_table(name, tables.get(name, [])),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def load(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def run_duckdb(data_dir: str, query: str) -> pa.Table:
    with duckdb.connect() as conn:
        for name in TABLE_SCHEMAS:
            conn.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
        return conn.sql(query).to_arrow_table()


def rows(table: DataFrame | pa.Table | Iterable[tuple]) -> list[tuple]:
    if isinstance(table, DataFrame):
        table = table.toArrow()
    if isinstance(table, pa.Table):
        return list(zip(*[column.to_pylist() for column in table.columns]))
    return [tuple(row) for row in table]


def assert_rows_equal(actual, expected) -> None:
    """Assert that two collections of rows are equal within floating-point tolerance, ignoring order."""

    def sort_rows(table) -> list[tuple]:
        def sort_key(row: tuple) -> tuple:
            non_floats = [value for value in row if not isinstance(value, float)]
            return repr(non_floats), [
                f"{value + 0.0:.9g}" if isinstance(value, float) else ""
                for value in row
            ]

        return sorted(rows(table), key=sort_key)

    def values_match(left, right) -> bool:
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
        return left == right

    actual, expected = sort_rows(actual), sort_rows(expected)
    mismatches = [
        (a, e)
        for a, e in zip(actual, expected)
        if len(a) != len(e) or not all(map(values_match, a, e))
    ]
    assert mismatches[:3] == []
    assert len(actual) == len(expected)


def get_final_plan(df: DataFrame) -> str:
    """Run a query and return the final physical plan after adaptive query execution."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def count_shuffled_rows(df: DataFrame, column: str) -> int:
    """Run a query and count the rows written by all shuffles whose schema includes `column`."""

    def count_records_written(node) -> int:
        if node.nodeName() == "AdaptiveSparkPlan":
            return count_records_written(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return count_records_written(node.plan())
        children = node.children()
        child_total = sum(
            count_records_written(children.apply(i)) for i in range(children.size())
        )
        shuffles_column = node.nodeName() == "Exchange" and column in list(
            node.schema().fieldNames()
        )
        return child_total + (
            node.metrics().apply("shuffleRecordsWritten").value()
            if shuffles_column
            else 0
        )

    df.collect()
    return count_records_written(df._jdf.queryExecution().executedPlan())


class Stop(Exception):
    """A simulated crash."""


def crash_on_write(monkeypatch, write_number: int) -> None:
    """Fail the `write_number`-th subsequent table write after its files are written but before it is committed."""
    original_touch, calls = Folder.touch, []

    def failing_touch(self, name):
        calls.append(name)
        if len(calls) == write_number:
            raise Stop(name)
        original_touch(self, name)

    monkeypatch.setattr(Folder, "touch", failing_touch)
