"""Operators for the skip ledger, which records listing pages with no links as `site`, `level` and `page` rows.

The ledger is not deduplicated: a page that was skipped twice has two entries.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat,
    count,
    explode_outer,
    flatten,
    forall,
    from_json,
    isnotnull,
    map_from_entries,
    map_keys,
    map_values,
    posexplode_outer,
    sort_array,
    struct,
    when,
)

from webtally.functions.planning import optimization_barrier
from webtally.operators.ordered import OrderedGroups
from webtally.schemas import LEVEL_KEY, PAGE_KEY

# Spark's JSON parser accepts trailing text, single quotes and nulls, so validate the exact structure first.
_SPACE = r"[ \t\r\n]*+"
_PAGE = rf"-?(?:0|[1-9][0-9]*+){_SPACE}"
_PAGES = rf"\[{_SPACE}(?:{_PAGE}(?:,{_SPACE}{_PAGE})*+)?\]{_SPACE}"
_LEVEL = rf'"(?:[0-9]|\\u003[0-9])++"{_SPACE}:{_SPACE}{_PAGES}'
_DOCUMENT = rf"\A{_SPACE}\{{{_SPACE}(?:{_LEVEL}(?:,{_SPACE}{_LEVEL})*+)?\}}{_SPACE}\z"


def _parse_ledger_json(documents: DataFrame) -> DataFrame:
    """Parse each site's JSON `content` into a `levels` map, or null if any part of it is invalid."""
    level_map = when(
        col("content").rlike(_DOCUMENT),
        from_json("content", "map<string, array<string>>"),
    )
    numbers = concat(map_keys("texts"), flatten(map_values("texts")))
    all_valid_ints = forall(numbers, lambda number: number.try_cast("int").isNotNull())
    parsed = documents.withColumn("texts", optimization_barrier(level_map))
    return parsed.select(
        "site", "content", when(all_valid_ints, col("texts")).alias("levels")
    )


def explode_ledgers(documents: DataFrame) -> DataFrame:
    """Explode ledgers like `parse_ledgers`, but keep empty levels (null `page`) and empty ledgers (null `level`)."""
    return (
        _parse_ledger_json(documents)
        .filter("levels IS NOT NULL")
        .select("site", explode_outer("levels").alias("level", "pages"))
        .select(*LEVEL_KEY, posexplode_outer("pages").alias("at", "page"))
        .selectExpr(
            "site", "int(level) AS level", "at + 1 AS position", "int(page) AS page"
        )
    )


def parse_ledgers(documents: DataFrame) -> DataFrame:
    """Parse JSON ledgers such as `{"4": [7, 3]}` into entries with a `position`, ignoring malformed ledgers."""
    return explode_ledgers(documents).filter("page IS NOT NULL")


def build_ledger_documents(entries: DataFrame, *order_by: Column) -> DataFrame:
    """Aggregate `explode_ledgers` rows into a `skipped` map per site, sorting each level by `order_by`, then page."""
    entry = when(isnotnull("page"), struct(*order_by, "page"))
    levels = entries.groupBy(*LEVEL_KEY).agg(
        sort_array(collect_list(entry))["page"].alias("pages")
    )
    map_entries = sort_array(
        collect_list(when(isnotnull("level"), struct("level", "pages")))
    )
    return levels.groupBy("site").agg(
        map_from_entries(map_entries).cast("map<string, array<int>>").alias("skipped")
    )


def find_malformed_ledgers(documents: DataFrame) -> DataFrame:
    """Return the `site` and `content` of ledgers that fail to parse and are therefore treated as empty."""
    return _parse_ledger_json(documents).filter(col("levels").isNull()).drop("levels")


def times_skipped(entries: DataFrame) -> DataFrame:
    """Count ledger entries per page."""
    return (
        entries.dropna(subset="page")
        .groupBy(*PAGE_KEY)
        .agg(count("*").alias("times_skipped"))
    )


def count_skips_per_site(entries: DataFrame) -> DataFrame:
    """Count ledger entries per site across all levels, including duplicates."""
    return entries.groupBy("site").agg(count("page").alias("site_skipped_pages"))


def find_skipped_page_ranges(entries: DataFrame) -> DataFrame:
    """Find ranges of consecutive skipped pages in each level."""
    pages = (
        OrderedGroups.of(times_skipped(entries), LEVEL_KEY, ["page"])
        .count_before("earlier")
        .rows
    )
    # Gaps and islands: the page number minus the count of preceding pages is constant within a range.
    ranges = pages.groupBy(*LEVEL_KEY, (col("page") - col("earlier")).alias("run")).agg(
        F.min("page").alias("first_page"),
        F.max("page").alias("last_page"),
        count("*").alias("page_count"),
        F.sum("times_skipped").alias("entries"),
    )
    return ranges.drop("run")
