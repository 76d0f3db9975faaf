"""Validate session CSV exports against the session schema and load each file exactly once."""

import re
from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, expr, octet_length, size, when

from webtally.functions.csv_text import split_cells
from webtally.functions.planning import optimization_barrier, with_columns_batched
from webtally.operators.waves import in_waves
from webtally.runtime import Workspace, repartition_if_small
from webtally.schemas import (
    NUMBER_COLUMNS,
    REQUIRED_COLUMNS,
    SESSION_COLUMNS,
    SESSION_TYPES,
)
from webtally.sources.csv_files import (
    BLOCK_BYTES,
    read_file_records,
    list_file_uris,
    decode_file_name,
    parse_text_records,
)
from webtally.sources.tables import StorageFormat, Table

# Strings that export tools use for missing values.
NULL_TOKENS = ("", "NA", "N/A", "NaN", "nan", "null", "NULL", "None")
_NUMBER = r"[+-]?+(?:[0-9]++(?:\.[0-9]*+)?+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+"

FILES_PER_LOAD = 500_000


class IncompleteLoadError(RuntimeError):
    """A load was not committed because its file or record counts didn't match the input."""


def read_archived_records(
    archive: DataFrame, share_above_bytes: int = 2**21
) -> DataFrame:
    """Read raw records from a table with one session file per row (`file_name`, `content`).

    Records from large files are rebalanced so that parsing is distributed across tasks.
    """
    is_large = octet_length("content") > share_above_bytes
    large_file_records = parse_text_records(
        archive.filter(is_large), SESSION_COLUMNS
    ).hint("rebalance")
    return parse_text_records(
        repartition_if_small(archive.filter(~is_large)), SESSION_COLUMNS
    ).union(large_file_records)


def _place(name: str) -> str:
    return f"get(places, {SESSION_COLUMNS.index(name)})"


def _typed_value_sql(name: str) -> str:
    """Build the SQL expression that extracts a typed session column from a record's `cells`."""
    cell = f"get(cells, {_place(name)})"
    value = (
        f"try_cast({cell} AS DOUBLE)"
        if name in NUMBER_COLUMNS
        else f"""replace({cell}, '""', '"')"""
    )
    return f"if({cell} IN {NULL_TOKENS}, NULL, {value}) AS `{name}`"


def _has_valid_numbers() -> Column:
    """Validate all numeric fields of a record with one regex. An embedded comma fails on the field count."""
    cells = ", ".join(
        f"coalesce(get(cells, {_place(name)}), '')" for name in NUMBER_COLUMNS
    )
    value_pattern = "|".join([_NUMBER, *map(re.escape, NULL_TOKENS)])
    return expr(f"concat_ws(',', {cells}, '')").rlike(
        rf"\A(?:(?:{value_pattern}),){{{len(NUMBER_COLUMNS)}}}\z"
    )


def _with_rejection_reasons(records: DataFrame) -> DataFrame:
    """Add each record's `cells` and a rejection `reason` for invalid records and files."""
    has_required_columns = expr(
        " AND ".join(f"{_place(name)} >= 0" for name in REQUIRED_COLUMNS)
    )
    reason = (
        when(col("is_header"), when(~has_required_columns, "missing_columns"))
        .when(size("cells") != col("width"), "bad_width")
        .when(~_has_valid_numbers(), "bad_number")
    )
    return (
        records.filter(col("is_header") | has_required_columns)
        .withColumn("cells", optimization_barrier(split_cells(col("record"))))
        .withColumn("reason", optimization_barrier(reason))
    )


def validate_records(records: DataFrame) -> DataFrame:
    """Validate raw records and classify them by `kind`, preserving file metadata columns.

    `rows` are valid records with typed session columns. `quarantine` holds invalid records and the headers
    of rejected files, with a `reason` and the raw `record`. `files` has one row per accepted file.
    """
    is_rejected = col("reason").isNotNull()
    is_header = col("is_header")
    classified = _with_rejection_reasons(records).withColumns(
        {
            "kind": when(is_rejected, "quarantine")
            .when(is_header, "files")
            .otherwise("rows"),
            "record": when(is_rejected, col("record")),
            "cells": when(~is_rejected & ~is_header, col("cells")),
        }
    )
    typed = with_columns_batched(
        classified, [_typed_value_sql(name) for name in SESSION_COLUMNS]
    )
    return typed.drop("width", "places", "is_header", "cells")


def select_valid_rows(validated: DataFrame) -> DataFrame:
    """Select the typed session rows from the output of `validate_records`."""
    return validated.filter("kind = 'rows'").drop(
        "kind", "reason", "record", "records_read"
    )


def select_quarantined_records(validated: DataFrame) -> DataFrame:
    """Select the `file_name`, `reason` and `record` of rejected files and invalid records."""
    return validated.filter("kind = 'quarantine'").select(
        "file_name", "reason", "record"
    )


def summarise_file_validation(records: DataFrame) -> DataFrame:
    """Return each file's acceptance status, missing session columns, and valid and invalid record counts."""
    reason = col("reason")
    is_header = col("is_header")
    is_accepted = count_if(reason == "missing_columns") == 0
    count_conditions = {
        "good_records": reason.isNull() & ~is_header,
        "bad_width": reason == "bad_width",
        "bad_number": reason == "bad_number",
    }
    by_file = _with_rejection_reasons(records).groupBy("file_name", "places")
    counts = by_file.agg(
        is_accepted.alias("accepted"),
        *[
            when(is_accepted, count_if(cond)).alias(name)
            for name, cond in count_conditions.items()
        ],
    )
    missing_names_sql = ", ".join(
        f"if(places[{i}] < 0, '{name}', NULL)" for i, name in enumerate(SESSION_COLUMNS)
    )
    missing_columns_sql = (
        f"sort_array(array_compact(array({missing_names_sql}))) AS missing_columns"
    )
    return counts.selectExpr(
        "file_name", "accepted", missing_columns_sql, *count_conditions
    )


def _check_complete(files: DataFrame, written: DataFrame) -> None:
    """Check that each file has exactly one header row and, unless the file was rejected, one row per record read."""
    row_delta_sql = "CASE WHEN records_read IS NULL THEN -1 WHEN reason IS NULL THEN records_read ELSE 0 END"
    deltas = written.selectExpr(
        "file_name",
        "int(records_read IS NOT NULL) AS files",
        f"{row_delta_sql} AS rows",
    )
    count_diffs = (
        deltas.union(files.selectExpr("file_name", "-1", "0"))
        .groupBy("file_name")
        .sum()
    )
    if mismatches := count_diffs.filter("`sum(files)` <> 0 OR `sum(rows)` <> 0").take(
        3
    ):
        raise IncompleteLoadError(
            f"Records read and stored differ for {[row.file_name for row in mismatches]}"
        )


class ExportStore:
    """A table of typed session rows, quarantined records and the list of loaded files.

    All three are written in one atomic commit, so an interrupted load never leaves a file partially loaded.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        prepare: Callable[[DataFrame], DataFrame] | None = None,
    ):
        """`prepare` is a row-level transform, such as cleaning, applied before writing. It may change `kind`."""
        session_ddl = ", ".join(
            f"`{name}` {dtype}" for name, dtype in SESSION_TYPES.items()
        )
        schema = f"file_name string, kind string, reason string, record string, records_read bigint, {session_ddl}"
        self._table = Table(spark, path, schema, StorageFormat(partition_by=("kind",)))
        self._prepare = prepare or (lambda records: records)

    def load(self, folder: str, **options: int) -> None:
        """Load new files from a folder, passing `options` to `load_files`."""
        self.load_files(list_file_uris(self._table.spark, folder), **options)

    def load_files(
        self,
        files: DataFrame,
        files_per_load: int = FILES_PER_LOAD,
        block_bytes: int = BLOCK_BYTES,
    ) -> None:
        """Load the files listed in `uri` in batches of about `files_per_load`, skipping file names already loaded."""
        pending = files.select("uri", decode_file_name("uri"))
        if self._table.exists():
            pending = pending.join(
                self.loaded_files().join(pending, "file_name", "left_semi"),
                "file_name",
                "left_anti",
            )
        with Workspace(files.sparkSession, "files") as workspace:
            for batch in in_waves(pending, ["file_name"], workspace, files_per_load):
                records = validate_records(
                    read_file_records(batch, SESSION_COLUMNS, block_bytes)
                )
                self._table.append(
                    self._prepare(records), check=partial(_check_complete, batch)
                )
        self._table.pack()

    def rows(self) -> DataFrame:
        """Return the `file_name` and session columns of every valid record."""
        return select_valid_rows(self._table.read())

    def quarantine(self) -> DataFrame:
        """Return rejected files and invalid records: `file_name`, `reason` and the raw `record`."""
        return select_quarantined_records(self._table.read())

    def loaded_files(self) -> DataFrame:
        """Return the `file_name` of every processed file, whether accepted or rejected."""
        header_filter = (
            "kind = 'files' OR kind = 'quarantine' AND reason = 'missing_columns'"
        )
        return self._table.read().filter(header_filter).select("file_name")
