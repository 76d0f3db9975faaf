"""Expand a crawl plan (one row per site and risk level) into the listing pages to request."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    explode,
    expr,
    format_string,
    lit,
    sequence,
)

from webtally.operators.groups import lookup
from webtally.schemas import LEVEL_KEY, PAGE_KEY

# Path template for one listing page of a risk level, and the substring that identifies listing URLs.
LISTING_PATH = "/encyclopedia?type=ips&risk=%d&page=%d"
LISTING_URL_MARKER = "/encyclopedia?"

PAGES_PER_BATCH = 10
_BATCHES_PER_RANGE = 1000


def build_site_plan(
    spark: SparkSession, site: str, page_counts: Sequence[int]
) -> DataFrame:
    """Build the crawl plan for one site from its page count per level, starting at level 1."""
    plan_rows = [
        (site, *level_page_count) for level_page_count in enumerate(page_counts, 1)
    ]
    return spark.createDataFrame(plan_rows, "site string, level int, max_page int")


def listing_url(path_template: str = LISTING_PATH) -> Column:
    """Build the listing URL from the `site`, `level` and `page` columns."""
    return concat("site", format_string(path_template, "level", "page")).alias("url")


def batch_start(batch_size: int = PAGES_PER_BATCH) -> Column:
    """Return the first page number of the batch containing `page`."""
    return (col("page") - (col("page") - 1) % batch_size).alias("start_page")


def get_distinct_levels(entries: DataFrame) -> DataFrame:
    """Return the distinct site and level pairs. For a catalog, these are the completed levels."""
    return entries.select(*LEVEL_KEY).distinct()


def exclude_completed_levels(df: DataFrame, catalog: DataFrame) -> DataFrame:
    """Drop plan or progress rows whose level is already in the catalog."""
    return lookup(df, get_distinct_levels(catalog), LEVEL_KEY, "left_anti")


def build_page_batches(plan: DataFrame, batch_size: int = PAGES_PER_BATCH) -> DataFrame:
    """Split each plan row into batches of pages from `start_page` to `end_page`.

    Levels are first split into page ranges and repartitioned, so no single task explodes a very large level.
    """
    range_size = batch_size * _BATCHES_PER_RANGE
    starts_sql = f"explode(sequence(stretch_start, least(stretch_start + {range_size - 1}, max_page), {batch_size}))"
    return (
        plan.filter("max_page >= 1")
        .withColumn(
            "stretch_start", expr(f"explode(sequence(1L, max_page, {range_size}))")
        )
        .repartition(
            plan.sparkSession.sparkContext.defaultParallelism,
            *LEVEL_KEY,
            "stretch_start",
        )
        .withColumn("start", expr(starts_sql))
        .selectExpr(
            "*",
            "int(start) AS start_page",
            f"int(least(start + {batch_size - 1}, max_page)) AS end_page",
        )
        .drop("max_page", "stretch_start", "start")
    )


def explode_batch_pages(batches: DataFrame) -> DataFrame:
    """Explode each batch into one row per page and add its `url`."""
    return batches.withColumn(
        "page", explode(sequence("start_page", "end_page"))
    ).select("*", listing_url())


def get_planned_pages(plan: DataFrame) -> DataFrame:
    """Return one row per listing page in the plan."""
    return explode_batch_pages(build_page_batches(plan))


def build_frontier(plan: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return all planned pages, flagged as `pending` unless their level is already in the catalog."""
    flagged = plan.join(
        get_distinct_levels(catalog).withColumn("pending", lit(False)),
        list(LEVEL_KEY),
        "left",
    )
    pages = get_planned_pages(flagged.fillna({"pending": True}))
    return pages.select(*PAGE_KEY, "url", "start_page", "end_page", "pending")
