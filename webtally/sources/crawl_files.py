"""Crawl state as plain CSV and JSON files, for import into and export from a crawl store."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from webtally.runtime import run_concurrently
from webtally.sources.crawl_store import CATALOG_CSV
from webtally.sources.files import Folder
from webtally.sources.tables import StorageFormat

_PARTS = {
    "final": ("site string, title string, link string, level int", CATALOG_CSV),
    "partial": (
        "site string, line_no int, title string, link string, level int",
        CATALOG_CSV,
    ),
    "ledgers": ("site string, skipped string", StorageFormat("json")),
}


class CrawlFiles:
    """A folder of crawl state for multiple sites, with three optional parts.

    - `final/level=N/`: CSV files with the header `site,title,link`.
    - `partial/level=N/`: CSV files with the header `site,line_no,title,link`.
    - `ledgers/`: JSON Lines with `site` and `skipped` (the ledger as an object or as raw file text).

    Reads fail on a CSV header mismatch, which prevents misaligned columns.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark, self._path = spark, path

    def final(self) -> DataFrame:
        """Return the records of completed levels."""
        return self._read("final").fillna("")

    def partial(self) -> DataFrame:
        """Return the numbered records saved while levels were in progress."""
        return self._read("partial").fillna("")

    def ledgers(self) -> DataFrame:
        """Return each ledger's `site` and unvalidated JSON `content`."""
        return self._read("ledgers").withColumnRenamed("skipped", "content")

    def write(self, final: DataFrame, partial: DataFrame, ledgers: DataFrame) -> None:
        """Write all three parts, failing if any already exists."""
        run_concurrently(
            self._spark,
            lambda: self._write("final", final),
            lambda: self._write("partial", partial),
            lambda: self._write("ledgers", ledgers),
        )

    def _read(self, part: str) -> DataFrame:
        (schema, storage), folder = _PARTS[part], Folder(
            self._spark, f"{self._path}/{part}"
        )
        if not folder.exists():
            return self._spark.createDataFrame([], schema)
        return self._spark.read.load(
            folder.path, storage.format, schema, enforceSchema=False, **storage.options
        )

    def _write(self, part: str, df: DataFrame) -> None:
        schema, storage = _PARTS[part]
        writer = df.select(StructType.fromDDL(schema).names).write.partitionBy(
            *storage.partition_by
        )
        writer.save(f"{self._path}/{part}", storage.format, **storage.options)


def read_level_csv(spark: SparkSession, path: str, site: str, level: int) -> DataFrame:
    """Read catalog entries from one level's CSV file, whose header must include `title` and `link`."""
    entries = spark.read.csv(path, header=True, multiLine=True, escape='"').fillna("")
    return entries.select(
        lit(site).alias("site"), lit(level).alias("level"), "link", "title"
    )


def read_ledger_json(spark: SparkSession, path: str, site: str) -> DataFrame:
    """Read a JSON file mapping levels to skipped pages as a ledger document (`site`, `content`)."""
    return spark.read.text(path, wholetext=True).select(
        lit(site).alias("site"), col("value").alias("content")
    )
