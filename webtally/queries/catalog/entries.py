"""Data quality, maintenance and title analysis queries over the saved catalog."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from webtally.models.holdout import train_test_split_by_key
from webtally.models.risk import RiskModel
from webtally.operators.catalog import reports
from webtally.operators.catalog.entries import dedup_progress
from webtally.plans.catalog_upkeep import refresh_catalog, repair_catalog
from webtally.queries.catalog.inputs import (
    crawl_plan,
    read_logged_pages,
    create_scratch_store,
    responses,
    saved_catalog,
)
from webtally.schemas import ENTRY_KEY, MISSING_TITLE
from webtally.sources.crawl_store import CrawlStore
from webtally.sources.tables import read_table


def _build_catalog_store(spark: SparkSession, data_dir: str) -> CrawlStore:
    store = create_scratch_store(spark)
    store.import_catalog(saved_catalog(spark, data_dir))
    return store


def dedup_catalog_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate an interrupted crawl's saved progress to one record per link and level, in crawl order."""
    return dedup_progress(read_table(spark, data_dir, "catalog_progress"))


DEDUP_CATALOG_PROGRESS_SQL = """
SELECT site, level, link, arg_min(title, line_no) AS title,
    row_number() OVER (PARTITION BY site, level ORDER BY min(line_no))::INT AS position, count(*) AS copies
FROM catalog_progress GROUP BY site, level, link
"""


def scan_catalog_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the saved catalog after a CSV round trip, which must preserve every title."""
    return _build_catalog_store(spark, data_dir).entries()


SCAN_CATALOG_CSV_SQL = "SELECT site, level, link, title FROM saved_catalog"


def filter_missing_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the saved entries with a missing title, whose detail pages are candidates for a retry."""
    return (
        saved_catalog(spark, data_dir)
        .filter(reports.is_title_missing())
        .select(*ENTRY_KEY)
    )


FILTER_MISSING_TITLES_SQL = (
    "SELECT site, level, link FROM saved_catalog WHERE title = 'N/A'"
)


def title_quality_by_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the saved catalog as CSV, read it back and report the percentage of missing titles per level."""
    return reports.summarise_title_quality(scan_catalog_csv(spark, data_dir))


TITLE_QUALITY_BY_LEVEL_SQL = """
SELECT site, level, count(*) AS total_count, count(*) FILTER (title = 'N/A') AS na_count,
    count(*) FILTER (title = '') AS empty_count, na_count / total_count * 100 AS na_percentage,
    format('{:.2f}%', na_percentage) AS na_shown
FROM saved_catalog GROUP BY site, level
"""


def repair_missing_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the saved catalog's missing titles from any later successful fetch of their detail pages."""
    return repair_catalog(
        responses(spark, data_dir), _build_catalog_store(spark, data_dir)
    )


def upsert_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert a new crawl into the saved catalog, marking entries that are new, retitled or no longer listed."""
    store = _build_catalog_store(spark, data_dir)
    return refresh_catalog(
        crawl_plan(spark, data_dir), read_logged_pages(spark, data_dir), store
    )


def duplicate_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find signature titles that a site lists under multiple links, which deduplication by link does not remove."""
    return reports.find_duplicate_titles(saved_catalog(spark, data_dir))


DUPLICATE_TITLES_SQL = """
SELECT site, title, count(DISTINCT link) AS link_count, min(link) AS first_link,
    list_sort(list(DISTINCT level)) AS levels
FROM saved_catalog WHERE title NOT IN ('', 'N/A') GROUP BY site, title HAVING link_count >= 2
"""


def title_family_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise risk levels and sites by signature family, the first segment of the dot-separated title."""
    return reports.summarise_family_risk(saved_catalog(spark, data_dir))


TITLE_FAMILY_RISK_SQL = """
SELECT trim(split_part(title, '.', 1), ' ') AS family, count(*) AS entries, count(DISTINCT site) AS sites,
    count(*) FILTER (level = 1) AS level_1, count(*) FILTER (level = 2) AS level_2,
    count(*) FILTER (level = 3) AS level_3, count(*) FILTER (level = 4) AS level_4,
    count(*) FILTER (level = 5) AS level_5, avg(level) AS mean_level
FROM saved_catalog WHERE contains(title, '.') AND family <> '' GROUP BY family
"""


def predict_risk_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each held-out entry's risk level from its title, using a model trained on the remaining entries."""
    titled_entries = saved_catalog(spark, data_dir).filter(
        ~col("title").isin("", MISSING_TITLE)
    )
    train_df, test_df = train_test_split_by_key(titled_entries, "link")
    return (
        RiskModel.fit(train_df).predict(test_df).select(*ENTRY_KEY, "predicted_level")
    )
