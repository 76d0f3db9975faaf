"""Transfer crawl state between a crawl store and a folder of plain files. No crawl plan is required."""

import hashlib

from pyspark.sql import SparkSession

from webtally.runtime import run_concurrently
from webtally.sources.crawl_files import CrawlFiles
from webtally.sources.crawl_store import CrawlStore
from webtally.sources.files import Folder


def import_state(spark: SparkSession, input_path: str, output_path: str) -> CrawlStore:
    """Import the `CrawlFiles` at `input_path` into a store at `output_path`, from which a crawl can resume.

    Malformed ledgers are quarantined in the store along with their site. Reimporting the same folder only completes
    the steps left by an interrupted import. Raises `FileExistsError` if the store holds another crawl.
    """
    source = Folder(spark, input_path)
    marker_folder = Folder(spark, f"{output_path}/_imported_from")
    if not source.exists():
        raise FileNotFoundError(input_path)
    files = CrawlFiles(spark, input_path)
    store = CrawlStore(spark, output_path)
    source_path_hash = hashlib.sha256(source.path.encode()).hexdigest()
    if source_path_hash not in marker_folder.names():
        if marker_folder.names() or store.catalog.exists() or store.progress.exists():
            raise FileExistsError(f"{output_path} already holds another crawl")
        marker_folder.touch(source_path_hash)
    run_concurrently(
        spark,
        lambda: store.import_catalog(files.final()),
        lambda: store.import_progress(files.partial()),
        lambda: store.import_ledgers(files.ledgers()),
    )
    return store


def export_state(
    spark: SparkSession, store: CrawlStore, output_path: str
) -> CrawlFiles:
    """Export a store's catalog, imported progress and ledgers to a new folder that `import_state` can read."""
    files = CrawlFiles(spark, output_path)
    files.write(store.entries(), store.imported_progress(), store.ledger_history())
    return files
