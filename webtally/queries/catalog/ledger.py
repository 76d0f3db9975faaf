"""Queries that read and update the ledger of skipped listing pages and retry those pages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, size

from webtally.operators.catalog.frontier import (
    get_distinct_levels,
    exclude_completed_levels,
    get_planned_pages,
)
from webtally.operators.catalog.ledger import (
    find_malformed_ledgers,
    find_skipped_page_ranges,
    parse_ledgers,
    count_skips_per_site,
)
from webtally.operators.catalog.listings import skipped_pages
from webtally.plans.catalog_upkeep import retry_skips
from webtally.plans.crawl import fetch_listings
from webtally.queries.catalog.inputs import (
    crawl_plan,
    read_logged_pages,
    create_scratch_store,
    saved_catalog,
    read_saved_ledgers,
)
from webtally.schemas import LEVEL_KEY


def load_skip_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the saved JSON ledgers. Malformed ledgers are treated as empty, and their sites are reported."""
    raw_ledgers = read_saved_ledgers(spark, data_dir)
    create_scratch_store(spark).report_malformed(raw_ledgers)
    return parse_ledgers(raw_ledgers)


def malformed_skip_ledgers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sites whose saved ledger cannot be parsed, leaving their skipped pages unknown."""
    return find_malformed_ledgers(read_saved_ledgers(spark, data_dir)).select("site")


def skipped_page_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the pages skipped by the previous crawl per site, omitting sites with none."""
    return count_skips_per_site(parse_ledgers(read_saved_ledgers(spark, data_dir)))


def skipped_page_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the saved ledger into ranges of consecutive pages to show gaps in the catalog."""
    return find_skipped_page_ranges(parse_ledgers(read_saved_ledgers(spark, data_dir)))


def merge_skip_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append a resumed crawl's skipped pages to the saved ledger and read its planned or non-empty levels from JSON."""
    plan = crawl_plan(spark, data_dir)
    store = create_scratch_store(spark)
    store.import_ledgers(read_saved_ledgers(spark, data_dir))
    saved_counts = (
        store.skips().groupBy(*LEVEL_KEY).agg(count("page").alias("saved_count"))
    )
    pending = get_planned_pages(
        exclude_completed_levels(plan, saved_catalog(spark, data_dir))
    )
    store.append_skips(
        skipped_pages(fetch_listings(pending, read_logged_pages(spark, data_dir))),
        plan,
        store.open_run(),
    )
    store.export_ledger()
    levels = (
        saved_counts.filter("saved_count > 0")
        .join(get_distinct_levels(plan), list(LEVEL_KEY), "full")
        .fillna({"saved_count": 0})
    )
    merged = store.ledger_levels().join(levels, list(LEVEL_KEY))
    return merged.withColumn("new_count", size("pages") - col("saved_count"))


def retry_skipped_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retry the saved ledger's pages and count the links that are new to the catalog."""
    store = create_scratch_store(spark)
    store.import_catalog(saved_catalog(spark, data_dir))
    store.import_ledgers(read_saved_ledgers(spark, data_dir))
    return retry_skips(
        crawl_plan(spark, data_dir), read_logged_pages(spark, data_dir), store
    )
