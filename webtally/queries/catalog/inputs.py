"""Shared inputs for crawl queries."""

from pyspark.sql import DataFrame, SparkSession

from webtally.runtime import create_scratch_folder
from webtally.sources.crawl_store import CrawlStore
from webtally.sources.pages import LoggedPages
from webtally.sources.tables import read_table


def crawl_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the crawl plan, with columns `site`, `level` and `max_page`."""
    return read_table(spark, data_dir, "crawl_plan")


def responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the page request log."""
    return read_table(spark, data_dir, "page_responses")


def read_logged_pages(spark: SparkSession, data_dir: str) -> LoggedPages:
    """Return a page source that replays the request log instead of making live requests."""
    return LoggedPages(responses(spark, data_dir))


def saved_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the catalog entries for the levels completed by a previous crawl."""
    return read_table(spark, data_dir, "saved_catalog")


def read_saved_ledgers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the previous crawl's skip ledgers, one JSON document per site."""
    return read_table(spark, data_dir, "skip_ledgers")


def create_scratch_store(spark: SparkSession) -> CrawlStore:
    """Create an empty crawl store in a scratch folder."""
    return CrawlStore(spark, create_scratch_folder(spark, "crawl"))


REQUESTS_SQL = """(
SELECT DISTINCT *, coalesce(contains(body, 'Access Denied') OR contains(body, 'Robot or Virus Scan'), false) AS block,
    CASE WHEN status IS NULL THEN 'transport_error' WHEN status NOT BETWEEN 200 AND 299 THEN 'http_error'
        WHEN body IS NULL THEN 'no_body' WHEN block THEN 'blocked' ELSE 'ok' END AS outcome
FROM page_responses)"""
