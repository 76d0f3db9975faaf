"""Stored session tables. The classes update their tables incrementally, without rereading historical hits."""

from collections.abc import Collection
from contextlib import AbstractContextManager
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, expr, lit

from webtally.operators.groups import latest_per_group, lookup, exclude_keys
from webtally.operators.sessions.cleaning import (
    DEFAULT_CLEANING_RULES,
    CleaningRules,
    apply_rules,
    cast_numbers,
    clean_hits,
)
from webtally.operators.sessions.products import product_totals, with_net_revenue
from webtally.operators.sessions.revenue import daily_revenue
from webtally.operators.sessions.sketches import (
    build_daily_visitor_sketches,
    estimate_visitors_by_period,
)
from webtally.operators.sessions.visits import has_visit_key, roll_up_visits
from webtally.runtime import Workspace, session_settings
from webtally.schemas import PRODUCT, SESSION_COLUMNS, SESSION_TYPES, VISIT_KEY
from webtally.sources.exports import select_valid_rows
from webtally.sources.files import Folder
from webtally.sources.folds import keep_latest_version, sum_by_key
from webtally.sources.tables import COMMIT_COLUMN, StorageFormat, MergedTable, Table


def store_clean_sessions(
    hits: DataFrame, output_path: str, rules: CleaningRules = DEFAULT_CLEANING_RULES
) -> DataFrame:
    """Overwrite the table at `output_path` with the cleaned hits and return its contents."""
    table = Table(hits.sparkSession, output_path)
    table.replace(clean_hits(hits, rules))
    return table.read()


def store_visits(hits: DataFrame, output_path: str) -> DataFrame:
    """Aggregate raw hits to one row per visit, overwrite the table at `output_path` and return its contents."""
    table = Table(hits.sparkSession, output_path)
    table.replace(roll_up_visits(hits))
    return table.read()


class VisitVersions:
    """A session table that upserts whole visits from delivered files.

    Visits are partitioned into `buckets` by ranges of `ids_per_bucket` visit IDs; neither setting may change for a
    table. IDs increase over time, so the buckets a merge rewrites are mostly recent ones. Reads need no shuffle.
    """

    _VERSION = ("delivered_at", "file_name")
    # Split Parquet's default 128 MB per-file write buffer across a task's open files.
    _OPEN_FILES = 16
    _LAYOUT = StorageFormat(
        options={"parquet.block.size": str(2**27 // _OPEN_FILES)},
        partition_by=("bucket",),
    )

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        ids_per_bucket: int = 2**21,
        buckets: int = 1024,
    ):
        session_schema = ", ".join(
            f"`{name}` {data_type}" for name, data_type in SESSION_TYPES.items()
        )
        schema = f"file_name string, {session_schema}, delivered_at timestamp_ntz, bucket int"
        self._table = Table(spark, f"{path}/visits", schema, self._LAYOUT)
        self._bucket = expr(
            f"coalesce(int(pmod(try_cast(visitId / {ids_per_bucket} AS BIGINT), {buckets})), -1)"
        )
        self._buckets = buckets
        self.without_visit = MergedTable(
            spark, f"{path}/without_visit", keep_latest_version(["file_name"])
        )

    def start_from(self, hits: DataFrame) -> None:
        """Load the initial rows, unless the table already exists."""
        if not self._table.exists():
            df = cast_numbers(hits).select(
                *SESSION_COLUMNS, self._bucket.alias("bucket")
            )
            df = df.selectExpr(
                "*", "string(NULL) AS file_name", "NULL::TIMESTAMP_NTZ AS delivered_at"
            )
            with self._writing_unsorted():
                self._table.append(df)

    def merge(self, validated: DataFrame) -> None:
        """Upsert the validated records of whole files, with their `delivered_at`. Idempotent and order-independent."""
        with Workspace(validated.sparkSession, "merge") as workspace:
            valid_rows = workspace.store(select_valid_rows(validated))
            self.without_visit.merge(valid_rows.filter(~has_visit_key()))
            incoming = valid_rows.filter(has_visit_key()).withColumn(
                "bucket", self._bucket
            )
            stored = self._rows_of(
                {row.bucket for row in incoming.select("bucket").distinct().collect()}
            )
            newer_versions = workspace.store(self._newer_versions(incoming, stored))
            updates = lookup(
                incoming, newer_versions, newer_versions.columns, "left_semi"
            )
            with self._writing_unsorted():
                self._table.append(
                    exclude_keys(stored, newer_versions, VISIT_KEY).unionByName(updates)
                )
        if len(self._table.live_commits()) > self._buckets:
            with self._writing_unsorted():
                self._table.replace(self._rows_of())

    def read(self) -> DataFrame:
        """Return the latest version of each visit with its source `file_name`, which is null for the initial load."""
        return self._rows_of().drop("delivered_at", "bucket")

    def _writing_unsorted(self) -> AbstractContextManager[None]:
        """Temporarily enable concurrent file writers, so a task sorts only once it reaches `_OPEN_FILES` buckets."""
        return session_settings(
            self._table.spark,
            {"spark.sql.maxConcurrentOutputFileWriters": str(self._OPEN_FILES)},
        )

    def _newer_versions(self, incoming: DataFrame, stored: DataFrame) -> DataFrame:
        """Return each incoming visit's latest version, unless the same or a later version is already stored."""
        incoming_versions = incoming.select(
            *VISIT_KEY, *self._VERSION, lit(False).alias("is_stored")
        )
        stored_versions = stored.filter("file_name IS NOT NULL").select(
            *VISIT_KEY, *self._VERSION, lit(True)
        )
        latest = latest_per_group(
            incoming_versions.union(stored_versions),
            VISIT_KEY,
            [*self._VERSION, "is_stored"],
        )
        return latest.filter("NOT is_stored").drop("is_stored")

    def _rows_of(self, bucket_ids: Collection[int] | None = None) -> DataFrame:
        """Read the given buckets (all by default), each from the latest commit that contains it."""
        bucket_commits = {
            int(name.removeprefix("bucket=")): commit
            for commit in self._table.live_commits()
            for name in Folder(self._table.spark, self._table.folder(commit)).names()
            if name.startswith("bucket=")
        }
        bucket_commits = {
            bucket: commit
            for bucket, commit in bucket_commits.items()
            if bucket_ids is None or bucket in bucket_ids
        }
        current_partitions = [
            f"{commit.id}/{bucket}" for bucket, commit in bucket_commits.items()
        ]
        df = self._table.read_commits(sorted(set(bucket_commits.values())))
        return df.filter(
            concat_ws("/", COMMIT_COLUMN, "bucket").isin(current_partitions)
        ).drop(COMMIT_COLUMN)


class ProductTotals:
    """Revenue, quantity and refunds per product, updated incrementally from batches of hits."""

    def __init__(self, spark: SparkSession, path: str):
        self._totals = Table(spark, path)

    def add(self, hits: DataFrame, batch: str) -> None:
        """Add a batch of raw hits to the totals, unless a batch with that name has already been applied."""
        totals = product_totals(apply_rules(hits))
        if self._totals.exists():
            totals = sum_by_key([PRODUCT])(totals.unionByName(self._totals.read()))
        self._totals.replace(totals, f"batch-{batch}")

    def read(self) -> DataFrame:
        """Return the cumulative totals across all batches."""
        return with_net_revenue(self._totals.read())


class DailyRevenue:
    """Revenue per day and channel, with support for overwriting individual days."""

    def __init__(self, spark: SparkSession, path: str):
        self._days = MergedTable(spark, path, keep_latest_version(["day"]))

    def rebuild(self, hits: DataFrame) -> None:
        """Recompute all days from raw hits."""
        self._days.replace(daily_revenue(apply_rules(hits)))

    def rewrite(self, hits: DataFrame, days: Collection[date]) -> None:
        """Recompute the given days and leave all others unchanged.

        Only hits from those days and a six-day lookback for each are read. The trailing totals of the six days
        after a corrected day are updated only if those days are also in `days`.
        """
        required_dates = {
            f"{day - timedelta(offset):%Y%m%d}" for day in days for offset in range(7)
        }
        recomputed = daily_revenue(
            apply_rules(hits).filter(col("date").isin(sorted(required_dates)))
        )
        # A day with no remaining rows is written as a null tombstone row that supersedes its stored rows.
        requested_days = hits.sparkSession.createDataFrame(
            [(day,) for day in set(days)], "day date"
        )
        self._days.merge(requested_days.join(recomputed, "day", "left"))

    def read(self) -> DataFrame:
        """Return the current rows for all days, excluding tombstones."""
        return self._days.read().filter(col("revenue").isNotNull())


class VisitorSketches:
    """Compact distinct-visitor sketches per channel and day, merged to estimate counts over longer periods."""

    def __init__(self, spark: SparkSession, path: str):
        self._days = MergedTable(spark, path, keep_latest_version(["date"]))

    def write_days(self, hits: DataFrame) -> None:
        """Build sketches for the days in `hits`, replacing any stored sketches for those days."""
        self._days.merge(build_daily_visitor_sketches(hits))

    def read(self) -> DataFrame:
        """Return estimated distinct visitors per channel, by month and overall."""
        return estimate_visitors_by_period(self._days.read())
