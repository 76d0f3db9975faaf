"""Input table readers and output tables with atomic writes.

Spark's overwrite mode deletes the old data before the new data exists, and its append mode duplicates rows
when a job is rerun. Here each write goes to a new subfolder and is committed by creating an empty marker
file. Data is never modified in place or deleted; the markers of superseded commits are archived, so that
reads list only the active ones. Concurrent writers are not supported.
"""

import uuid
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from typing import NamedTuple
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StringType, StructField, StructType

from webtally.sources.files import Folder

COMMIT_COLUMN = "_commit"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<data_dir>/<name>.parquet`, which may be a single file or a directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


@dataclass(frozen=True)
class StorageFormat:
    """A table's file format, read/write options, partitioning and sort order."""

    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)
    partition_by: tuple[str, ...] = ()
    # Spark does not guarantee file read order, so ordered tables are re-sorted on every read.
    sort: Callable[[DataFrame], DataFrame] = lambda df: df


PARQUET = StorageFormat()


class Commit(NamedTuple):
    """A committed write. IDs sort in commit order.

    The mode is `append`, `replace`, or `pack-N` for a compaction of the commits from number N onward.
    """

    id: str
    mode: str
    tag: str

    @property
    def number(self) -> int:
        """The zero-based sequence number of this commit."""
        return int(self.id.partition("-")[0])

    @property
    def covers_from(self) -> int:
        """The sequence number of the earliest commit that this one covers."""
        return (
            self.number
            if self.mode == "append"
            else int(self.mode.partition("-")[2] or 0)
        )

    @property
    def marker(self) -> str:
        """The name of this commit's marker file."""
        return f"{self.id}.{quote(self.tag, safe='')}.{self.mode}"

    @classmethod
    def of_marker(cls, name: str) -> "Commit":
        """Parse a commit from its marker file name."""
        commit_id, *tag_parts, mode = name.split(".")
        return cls(commit_id, mode, unquote(".".join(tag_parts)))


def _get_active_commits(commits: list[Commit]) -> list[Commit]:
    active = []
    for commit in reversed(commits):
        if not active or commit.number < active[-1].covers_from:
            active.append(commit)
    return active[::-1]


class Table:
    """A file-backed table with atomic commits. Writes with a `tag` are idempotent: each tag is committed once."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | None = None,
        layout: StorageFormat = PARQUET,
    ):
        self.spark = spark
        self.path = path
        self.layout = layout
        self._declared = self._schema = StructType.fromDDL(schema) if schema else None
        self._markers = Folder(spark, f"{path}/_markers")

    def live_commits(self) -> list[Commit]:
        """Return the active commits, oldest first."""
        return _get_active_commits(self._listed_commits())

    def writes(self) -> int:
        """Return the total number of commits, including superseded ones."""
        return 1 + max((commit.number for commit in self._listed_commits()), default=-1)

    def exists(self) -> bool:
        """Return whether the table has any commits."""
        return self.writes() > 0

    def has(self, tag: str) -> bool:
        """Return whether a write with this tag has been committed."""
        return (
            any(commit.tag == tag for commit in self._listed_commits())
            or self._superseded(tag).exists()
        )

    def append(
        self,
        df: DataFrame,
        tag: str = "",
        check: Callable[[DataFrame], None] | None = None,
    ) -> None:
        """Append rows, matching columns by name and casting them to the table schema.

        `check` validates the written rows before the commit, and aborts it by raising.
        """
        self._write(df, "append", tag, check)

    def pack(self, fan_in: int = 16) -> None:
        """Compact the latest commits once `fan_in` of them are of similar size, measured in commits covered.

        Calling this after each append keeps both the active commit count and write amplification logarithmic.
        """
        active = self.live_commits()
        sizes = [commit.number - commit.covers_from + 1 for commit in active]
        for i in range(len(active) - fan_in + 1):
            if sum(sizes[i:]) >= fan_in * sizes[i]:
                return self._write(
                    self.read_commits(active[i:]).drop(COMMIT_COLUMN),
                    f"pack-{active[i].covers_from}",
                )

    def replace(self, df: DataFrame, tag: str = "") -> None:
        """Overwrite the table with `df`, which may be derived from this table."""
        self._write(df, "replace", tag)

    def read(self) -> DataFrame:
        """Return a snapshot of the table that is unaffected by later writes."""
        return self.layout.sort(
            self.read_commits(self.live_commits()).drop(COMMIT_COLUMN)
        )

    def read_commits(self, commits: list[Commit]) -> DataFrame:
        """Read the rows of the given commits, with the commit ID in an extra column."""
        reader = self.spark.read.format(self.layout.format).options(
            basePath=self.path, **self.layout.options
        )
        paths = [self.folder(commit) for commit in commits]
        if self._schema is None:
            if not commits:
                raise FileNotFoundError(f"Nothing has been written to {self.path}")
            return reader.load(paths)
        schema = StructType([*self._schema, StructField(COMMIT_COLUMN, StringType())])
        if not commits:
            return (
                self.spark.range(0)
                .select(lit(None).cast(schema).alias("row"))
                .select("row.*")
                .limit(0)
            )
        df = reader.schema(schema).load(paths)
        return df.to(schema) if self.layout.partition_by else df

    def folder(self, commit: Commit) -> str:
        """Return the path of a commit's data files, for use by external readers."""
        return f"{self.path}/{COMMIT_COLUMN}={commit.id}"

    def superseded_folders(self) -> list[str]:
        """List the folders of superseded commits, which a retention job may delete once they have no readers."""
        archive = Folder(self.spark, f"{self.path}/_superseded")
        markers = [
            name
            for tag in archive.names()
            for name in Folder(self.spark, f"{archive.path}/{tag}").names()
        ]
        return [self.folder(Commit.of_marker(name)) for name in sorted(markers)]

    def _listed_commits(self) -> list[Commit]:
        return [Commit.of_marker(name) for name in self._markers.names()]

    def _superseded(self, tag: str) -> Folder:
        return Folder(self.spark, f"{self.path}/_superseded/tag={quote(tag, safe='')}")

    def _write(
        self, df: DataFrame, mode: str, tag: str = "", check: Callable | None = None
    ) -> None:
        if tag and self.has(tag):
            return
        previous = self._listed_commits()
        if mode != "replace" and previous:
            schema = (
                self._schema
                or self.read_commits(previous[-1:]).drop(COMMIT_COLUMN).schema
            )
        else:
            schema = self._declared or df.schema.toNullable()
        commit = Commit(
            f"{previous[-1].number + 1 if previous else 0:09d}-{uuid.uuid4().hex[:12]}",
            mode,
            tag,
        )
        writer = (
            df.to(schema)
            .write.format(self.layout.format)
            .options(**self.layout.options)
        )
        writer.partitionBy(*self.layout.partition_by).save(self.folder(commit))
        if check:
            check(self.read_commits([commit]))
        self._markers.touch(commit.marker)
        self._schema = schema
        for superseded in set(previous) - set(_get_active_commits([*previous, commit])):
            archive = self._superseded(superseded.tag)
            archive.create()
            self._markers.move(superseded.marker, archive)


class MergedTable(Table):
    """A merge-on-read table stored as a change log, so that merge cost scales with the size of the change.

    `fold` reduces the change records, which include their commit ID, to the current rows. Once there are more
    than `compact_after` active commits, they are compacted into a single snapshot.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        fold: Callable[[DataFrame], DataFrame],
        schema: str | None = None,
        compact_after: int = 24,
    ):
        super().__init__(spark, path, schema)
        self.fold = fold
        self.compact_after = compact_after

    def merge(self, changes: DataFrame, tag: str = "") -> None:
        """Append a set of changes and compact the table if needed."""
        self.append(changes, tag)
        if len(self.live_commits()) > self.compact_after:
            self.replace(self.read())

    def read(
        self, prefilter: Callable[[DataFrame], DataFrame] = lambda changes: changes
    ) -> DataFrame:
        """Return the current rows, optionally applying `prefilter` first to avoid folding the entire change log."""
        commits = self.live_commits()
        df = prefilter(self.read_commits(commits))
        needs_fold = any(commit.mode == "append" for commit in commits)
        return (self.fold(df) if needs_fold else df).drop(COMMIT_COLUMN)
