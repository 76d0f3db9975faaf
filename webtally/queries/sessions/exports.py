"""Queries over session CSV exports, archived in `session_exports` as one row per file."""

from pyspark.sql import DataFrame, SparkSession

from webtally.operators.sessions.resends import find_resent_files
from webtally.plans.session_report import run_session_report
from webtally.plans.session_tables import VisitVersions
from webtally.queries.sessions.inputs import read_raw_hits
from webtally.runtime import create_scratch_folder
from webtally.sources.archive import unpack_archive, with_archive_names
from webtally.sources.exports import (
    ExportStore,
    read_archived_records,
    summarise_file_validation,
    select_valid_rows,
    select_quarantined_records,
    validate_records,
)
from webtally.sources.tables import read_table
from webtally.streaming.replay import replay_archive
from webtally.streaming.sessions import CleanExports


def _read_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "session_exports")


def validate_session_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each file against the session schema and count valid and invalid records without loading them."""
    return summarise_file_validation(
        read_archived_records(_read_archive(spark, data_dir))
    )


def quarantined_session_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw invalid records and headers of rejected files, with rejection reasons to report upstream."""
    return select_quarantined_records(
        validate_records(read_archived_records(_read_archive(spark, data_dir)))
    )


def find_resent_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files that duplicate previously delivered records, and the revenue double-counted in the report."""
    return find_resent_files(
        select_valid_rows(
            validate_records(read_archived_records(_read_archive(spark, data_dir)))
        )
    )


def ingest_session_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpack the exports and load them into one typed table, quarantining invalid files and records."""
    archive = _read_archive(spark, data_dir)
    scratch_dir = create_scratch_folder(spark, "ingest")
    unpack_archive(archive, f"{scratch_dir}/deliveries")
    store = ExportStore(spark, f"{scratch_dir}/loaded")
    store.load(f"{scratch_dir}/deliveries")
    return with_archive_names(store.rows(), archive)


def session_report_from_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpack the exports, run the full session report and return a summary of its three results."""
    scratch_dir = create_scratch_folder(spark, "report")
    unpack_archive(_read_archive(spark, data_dir), f"{scratch_dir}/deliveries")
    return run_session_report(
        spark, f"{scratch_dir}/deliveries", f"{scratch_dir}/report"
    ).summary()


def upsert_session_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert exported visits into the stored session table, keeping the latest version of each visit."""
    table = VisitVersions(spark, create_scratch_folder(spark, "visit-versions"))
    table.start_from(read_raw_hits(spark, data_dir))
    table.merge(validate_records(read_archived_records(_read_archive(spark, data_dir))))
    return table.read()


def stream_clean_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and clean the exports as a stream, appending each file's rows exactly once."""
    scratch_dir = create_scratch_folder(spark, "export-stream")
    return replay_archive(
        CleanExports(spark, scratch_dir, f"{scratch_dir}/inbox"),
        _read_archive(spark, data_dir),
    )
