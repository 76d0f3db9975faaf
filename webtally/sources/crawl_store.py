"""Crawl state persisted between runs: the catalog, the skip ledger and in-progress records."""

import logging
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, isnull, lit, when

from webtally.operators.catalog.frontier import exclude_completed_levels
from webtally.operators.catalog.ledger import (
    build_ledger_documents,
    explode_ledgers,
    find_malformed_ledgers,
)
from webtally.operators.groups import lookup
from webtally.schemas import LEVEL_KEY, PAGE_KEY
from webtally.sources.tables import COMMIT_COLUMN, StorageFormat, Table

log = logging.getLogger(__name__)

# These options round-trip titles that are empty, padded, or contain quotes and line breaks.
# Multiline CSV files aren't splittable, so their size is capped on write.
CATALOG_CSV = StorageFormat(
    "csv",
    {
        "header": "true",
        "escape": '"',
        "charToEscapeQuoteEscaping": '"',
        "multiLine": "true",
        "lineSep": "\n",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "maxRecordsPerFile": "2000000",
    },
    partition_by=("level",),
)

_IMPORT_TAG, _IMPORTED_RUN = "import", 0


class CrawlStore:
    """The tables in a crawl's output folder.

    The catalog is CSV with a header, partitioned by level. Writes are atomic, so any level in the catalog is
    complete. Skipped pages are stored as rows and exported as the `ledger`: one JSON line per site, mapping
    each level to its pages.
    """

    def __init__(self, spark: SparkSession, path: str):
        level_ddl = "site string, level int"
        record_ddl = (
            f"{level_ddl}, page int, pos int, link string, title string, reason string"
        )
        self.catalog = Table(
            spark,
            f"{path}/catalog",
            f"{level_ddl}, link string, title string",
            CATALOG_CSV,
        )
        self.ledger = Table(
            spark,
            f"{path}/ledger",
            "site string, skipped map<string, array<int>>",
            StorageFormat("json"),
        )
        self._skips = Table(
            spark, f"{path}/skips", f"{level_ddl}, page int, position int"
        )
        self.progress = Table(spark, f"{path}/progress", f"run int, {record_ddl}")
        self.recovered = Table(spark, f"{path}/recovered", f"{level_ddl}, link string")
        self.malformed_ledgers = Table(
            spark, f"{path}/malformed_ledgers", "site string, content string"
        )

    def import_catalog(self, entries: DataFrame) -> None:
        """Import a previous crawl's catalog. Like the other imports, this is applied only once."""
        self.catalog.append(entries, _IMPORT_TAG)

    def import_progress(self, partial_records: DataFrame) -> None:
        """Import a previous crawl's partial records. They lack page numbers, so they are stored but not resumed."""
        records = partial_records.withColumnRenamed("line_no", "pos").selectExpr(
            "*",
            f"{_IMPORTED_RUN} AS run",
            "int(NULL) AS page",
            "string(NULL) AS reason",
        )
        self.progress.append(records, _IMPORT_TAG)

    def import_ledgers(self, documents: DataFrame) -> None:
        """Import JSON ledgers (`site`, `content`), reporting malformed ones and treating them as empty."""
        self.report_malformed(documents)
        self._skips.append(explode_ledgers(documents), _IMPORT_TAG)

    def report_malformed(self, documents: DataFrame) -> None:
        """Quarantine malformed JSON ledgers with their sites, and log a warning if there are any."""
        self.malformed_ledgers.replace(find_malformed_ledgers(documents))
        if sample_sites := [row.site for row in self.malformed_ledgers.read().take(3)]:
            log.warning(
                "Ignoring malformed ledgers, such as of %s; see %s",
                sample_sites,
                self.malformed_ledgers.path,
            )

    def entries(self) -> DataFrame:
        """Return the catalog entries: `site`, `level`, `link` and `title`."""
        return self.catalog.read().fillna("")

    def entries_with_origin(self) -> DataFrame:
        """Return the catalog with an `origin`: `crawled` if the last completed run added the entry, else `saved`."""
        commits = self.catalog.live_commits()
        last_run_commit_ids = [
            commit.id
            for commit in commits
            if commit.tag == self.run_tag(self.open_run() - 1)
        ]
        origin = when(
            col(COMMIT_COLUMN).isin(last_run_commit_ids), "crawled"
        ).otherwise("saved")
        return (
            self.catalog.read_commits(commits)
            .fillna("")
            .withColumn("origin", origin)
            .drop(COMMIT_COLUMN)
        )

    def ledger_levels(self) -> DataFrame:
        """Return the exported ledger as one row per site and level, with sorted `pages`."""
        levels = self.ledger.read().select(
            "site", explode("skipped").alias("level", "pages")
        )
        return levels.withColumn("level", col("level").cast("int"))

    def skips(self) -> DataFrame:
        """Return one row per ledger entry. A row with a null `page` is a placeholder for its level."""
        return self._skips.read().dropna(subset="level").drop("position")

    def ledger_history(self) -> DataFrame:
        """Return each site's `skipped` map: imported pages in their original order, then pages from later runs."""
        return build_ledger_documents(
            self._skips.read(), isnull("position"), col("position")
        )

    def append_skips(self, skips: DataFrame, plan: DataFrame, run: int) -> None:
        """Append a run's skipped pages and a placeholder for each planned level. Idempotent per run."""
        entries = skips.select(*PAGE_KEY).unionByName(
            plan.select(*LEVEL_KEY), allowMissingColumns=True
        )
        self._skips.append(entries.withColumn("position", lit(None)), self.run_tag(run))

    def remove_skips(self, pages: DataFrame, plan: DataFrame) -> None:
        """Remove all entries for the given pages, keeping a placeholder for each existing or planned level."""
        skips = self._skips.read()
        levels = skips.select(*LEVEL_KEY).union(plan.select(*LEVEL_KEY)).distinct()
        remaining_skips = lookup(
            skips.dropna(subset="page"), pages.select(*PAGE_KEY), PAGE_KEY, "left_anti"
        )
        self._skips.replace(
            remaining_skips.unionByName(levels, allowMissingColumns=True)
        )

    def export_ledger(self) -> None:
        """Write the ledger as JSON, including empty levels. The format requires all of a site's pages on one line."""
        self.ledger.replace(build_ledger_documents(self._skips.read()))

    def open_run(self) -> int:
        """Return the number of the current or next run. A run completes when it commits to the catalog."""
        return next(run for run in count(1) if not self.catalog.has(self.run_tag(run)))

    @staticmethod
    def run_tag(run: int) -> str:
        """Return the commit tag for a run's ledger and catalog writes."""
        return f"run-{run}"

    def open_progress(self) -> DataFrame:
        """Return the records saved so far by the current run."""
        return self.progress.read().filter(col("run") == self.open_run()).drop("run")

    def imported_progress(self) -> DataFrame:
        """Return the remaining imported partial records: `site`, `level`, `line_no`, `link` and `title`."""
        imported = self.progress.read().filter(col("run") == _IMPORTED_RUN)
        return imported.select(*LEVEL_KEY, col("pos").alias("line_no"), "link", "title")

    def drop_finished_progress(self) -> None:
        """Drop all progress except imported records of incomplete levels. Call this between runs."""
        imported = self.progress.read().filter(col("run") == _IMPORTED_RUN)
        incomplete = (
            exclude_completed_levels(imported, self.entries())
            if self.progress.has(_IMPORT_TAG)
            else imported.limit(0)
        )
        self.progress.replace(incomplete)
