"""Summary reports for a catalog and the crawl that produced it."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    count_if,
    isnotnull,
    lit,
    sort_array,
    struct,
    substring_index,
    trim,
    when,
)

from webtally.functions.numbers import format_percentage, percentage
from webtally.functions.responses import is_usable, response_outcome
from webtally.operators.catalog.frontier import batch_start, get_planned_pages
from webtally.operators.catalog.ledger import explode_ledgers, count_skips_per_site
from webtally.operators.catalog.titles import parse_titles
from webtally.operators.groups import lookup
from webtally.operators.ordered import OrderedGroups
from webtally.schemas import LEVEL_KEY, MISSING_TITLE

RISK_LEVELS = (1, 2, 3, 4, 5)


def is_title_missing() -> Column:
    """Check whether `title` is exactly `N/A`. An empty title does not count as missing."""
    return col("title") == MISSING_TITLE


def summarise_title_quality(catalog: DataFrame) -> DataFrame:
    """Count missing and empty titles per site and level."""
    return (
        catalog.groupBy(*LEVEL_KEY)
        .agg(
            count("*").alias("total_count"),
            count_if(is_title_missing()).alias("na_count"),
            count_if(col("title") == "").alias("empty_count"),
        )
        .withColumn("na_percentage", percentage("na_count", "total_count"))
        .withColumn("na_shown", format_percentage("na_percentage"))
    )


def build_run_report(
    plan: DataFrame, catalog: DataFrame, ledger: DataFrame
) -> DataFrame:
    """Count entries, missing titles and skipped pages per planned level, and add each site's total skip count."""
    skip_counts = ledger.groupBy(*LEVEL_KEY).agg(count("page").alias("skipped_pages"))
    level_stats = (
        plan.select(*LEVEL_KEY)
        .join(
            summarise_title_quality(catalog).drop("empty_count", "na_shown"),
            list(LEVEL_KEY),
            "left",
        )
        .join(skip_counts, list(LEVEL_KEY), "left")
    )
    return lookup(level_stats, count_skips_per_site(ledger), ["site"]).fillna(0)


def build_batch_report(progress: DataFrame) -> DataFrame:
    """Summarise each saved batch of pages, with a cumulative record count per level."""
    batches = progress.groupBy(*LEVEL_KEY, batch_start()).agg(
        F.max("page").alias("end_page"),
        count("link").alias("saved_rows"),
        count_if(is_title_missing()).alias("missing_titles"),
        count("reason").alias("skipped_pages"),
    )
    cumulative = OrderedGroups.of(batches, LEVEL_KEY, ["start_page"]).sum_before(
        "earlier", col("saved_rows")
    )
    return cumulative.rows.withColumn(
        "rows_so_far", col("earlier") + col("saved_rows")
    ).drop("earlier")


def find_duplicate_titles(catalog: DataFrame) -> DataFrame:
    """Find titles that a site lists under multiple links, with the risk levels they appear in."""
    return (
        catalog.filter(~col("title").isin("", MISSING_TITLE))
        .groupBy("site", "title")
        .agg(
            count_distinct("link").alias("link_count"),
            F.min("link").alias("first_link"),
            sort_array(collect_set("level")).alias("levels"),
        )
        .filter("link_count >= 2")
    )


def summarise_family_risk(
    catalog: DataFrame, levels: Sequence[int] = RISK_LEVELS
) -> DataFrame:
    """Count entries per risk level for each signature family (the title prefix before the first dot)."""
    return (
        catalog.filter(col("title").contains("."))
        .withColumn("family", trim(substring_index("title", ".", 1)))
        .filter("family <> ''")
        .groupBy("family")
        .agg(
            count("*").alias("entries"),
            count_distinct("site").alias("sites"),
            *[
                count_if(col("level") == level).alias(f"level_{level}")
                for level in levels
            ],
            avg("level").alias("mean_level"),
        )
    )


def build_state_report(
    final: DataFrame, partial: DataFrame, ledgers: DataFrame
) -> DataFrame:
    """Report the crawl state of each level that has records or appears in a valid JSON ledger.

    `pages` is the ledger's list in its original order, or null if the level is not in any valid ledger.
    """
    records = final.selectExpr(*LEVEL_KEY, "'final' AS part").union(
        partial.selectExpr(*LEVEL_KEY, "'partial'")
    )
    ledger_entries = (
        explode_ledgers(ledgers)
        .dropna(subset="level")
        .withColumn("part", lit("ledger"))
    )
    combined = ledger_entries.unionByName(records, allowMissingColumns=True)
    final_count, partial_count, ledger_count = (
        count_if(col("part") == part) for part in ("final", "partial", "ledger")
    )
    pages = sort_array(
        collect_list(when(isnotnull("page"), struct("position", "page")))
    )["page"]
    return combined.groupBy(*LEVEL_KEY).agg(
        when(final_count > 0, "complete")
        .when(partial_count > 0, "partial")
        .otherwise("no_output")
        .alias("state"),
        final_count.alias("final_rows"),
        partial_count.alias("partial_rows"),
        when(ledger_count > 0, pages).alias("pages"),
    )


def build_request_report(responses: DataFrame, plan: DataFrame) -> DataFrame:
    """Report each logged request's `url`, `kind`, `outcome` and `title`. Planned listings have a null `title`."""
    usable_body = when(is_usable(), col("body")).alias("body")
    parsed = parse_titles(
        responses.select("url", response_outcome().alias("outcome"), usable_body)
    )
    listings = get_planned_pages(plan).select("url", lit("listing").alias("kind"))
    classified = parsed.join(listings.hint("merge"), "url", "left").fillna(
        {"kind": "detail"}
    )
    return classified.select(
        "url",
        "kind",
        "outcome",
        when(col("kind") == "detail", col("title")).alias("title"),
    )
