"""Deduplicate, upsert and repair catalog entries, which are keyed by site, level and link."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, when

from webtally.operators.catalog.titles import filter_detail_pages, parse_titles
from webtally.operators.groups import latest_per_group, apply_bloom_filter, lookup
from webtally.operators.ordered import OrderedGroups
from webtally.schemas import ENTRY_KEY, FETCH_ORDER, LEVEL_KEY, MISSING_TITLE


def deduplicate_links(records: DataFrame, order_cols: Sequence[str]) -> DataFrame:
    """Return the first record per entry key, with its `order_cols` and the key's record count as `copies`."""
    first_records = records.groupBy(*ENTRY_KEY).agg(
        F.min(struct(*order_cols, "title")).alias("first"), count("*").alias("copies")
    )
    return first_records.select(*ENTRY_KEY, "first.*", "copies")


def dedup_progress(progress: DataFrame) -> DataFrame:
    """Deduplicate an interrupted crawl's numbered progress lines and add each link's `position` in discovery order."""
    deduplicated = OrderedGroups.of(
        deduplicate_links(progress, ["line_no"]), LEVEL_KEY, ["line_no"]
    )
    position = (col("earlier") + 1).cast("int").alias("position")
    return deduplicated.count_before("earlier").rows.select(
        *ENTRY_KEY, "title", position, "copies"
    )


def upsert_catalog(catalog: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert new crawl results into a catalog, recording each entry's `change` type and `old_title`.

    Entries are never deleted, and a missing title never overwrites an existing one.
    """
    old_title = col("old_title")
    new_title = col("new_title")
    joined = catalog.select(*ENTRY_KEY, col("title").alias("old_title")).join(
        updates.select(*ENTRY_KEY, col("title").alias("new_title")),
        list(ENTRY_KEY),
        "full",
    )
    change_type = (
        when(old_title.isNull(), "added")
        .when(new_title.isNull(), "not_seen")
        .when((new_title != old_title) & (new_title != MISSING_TITLE), "retitled")
        .otherwise("unchanged")
    )
    title = when(change_type.isin("added", "retitled"), new_title).otherwise(old_title)
    return joined.select(
        *ENTRY_KEY, title.alias("title"), old_title, change_type.alias("change")
    )


def repair_titles(catalog: DataFrame, responses: DataFrame) -> DataFrame:
    """Backfill `N/A` titles with the latest valid title from a request log, and flag those entries as `repaired`.

    Responses are parsed in the scan stage, after a Bloom filter drops nearly all responses for other links.
    """
    is_title_missing = col("title") == MISSING_TITLE
    urls_to_repair = catalog.filter(is_title_missing).selectExpr("link AS url")
    titles = parse_titles(
        apply_bloom_filter(filter_detail_pages(responses), urls_to_repair, "url")
    )
    valid_titles = titles.filter(~col("title").isin(MISSING_TITLE, "")).select(
        "url", *FETCH_ORDER, "title"
    )
    latest_titles = latest_per_group(valid_titles, ["url"], FETCH_ORDER).selectExpr(
        "url AS link", "title AS found"
    )
    is_repaired = is_title_missing & col("found").isNotNull()
    title = when(is_repaired, col("found")).otherwise(col("title"))
    return lookup(catalog, latest_titles, ["link"]).select(
        *ENTRY_KEY, title.alias("title"), is_repaired.alias("repaired")
    )
