"""Parse listing pages into detail page links, recording a skip reason for pages with no links."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    get,
    inline_outer,
    size,
    split,
    struct,
    transform,
    when,
)

from webtally.functions.markup import ElementMatcher, Selector, select_html
from webtally.schemas import PAGE_KEY

# section.table-body div.row[onclick]
PRIMARY_ROW_SELECTOR = Selector(
    [ElementMatcher("div", "row", "onclick")],
    inside=ElementMatcher("section", "table-body"),
    take="onclick",
)
# div.row[onclick], tr[onclick], .item[onclick]
FALLBACK_ROW_SELECTOR = Selector(
    [
        ElementMatcher("div", "row", "onclick"),
        ElementMatcher("tr", None, "onclick"),
        ElementMatcher(None, "item", "onclick"),
    ],
    take="onclick",
)


def parse_onclick_link(site: Column, onclick: Column) -> Column:
    """Append the first single-quoted string in `onclick` to `site`. Return null if there is no single quote."""
    return concat(site, get(split(onclick, "'", 3), 1))


def row_handlers(
    body: Column,
    main: Selector = PRIMARY_ROW_SELECTOR,
    fallback: Selector = FALLBACK_ROW_SELECTOR,
) -> Column:
    """Extract the rows' `onclick` handlers with the `main` and `fallback` selectors. Return null for a null body."""
    return select_html(body, main=main, fallback=fallback)


def parse_listings(pages: DataFrame) -> DataFrame:
    """Explode the `row_handlers` result in `found` into one row per link, with its row position in `pos`.

    A page with no links produces one row with a `reason` instead. `found` must be null for a failed
    fetch. The fallback selector is used only when the main selector has no matches.
    """
    handlers = when(size("found.main") > 0, col("found.main")).otherwise(
        col("found.fallback")
    )
    indexed_links = transform(
        handlers,
        lambda onclick, i: struct(
            (i + 1).alias("pos"), parse_onclick_link(col("site"), onclick).alias("link")
        ),
    )
    failure_reason = when(col("found").isNull(), "fetch_failed").when(
        size(handlers) == 0, "no_rows"
    )
    return (
        pages.select(*PAGE_KEY, "found")
        .withColumn("failure", failure_reason.otherwise("no_links"))
        .select(
            *PAGE_KEY,
            inline_outer(F.filter(indexed_links, lambda row: row["link"].isNotNull())),
            "failure"
        )
        .select(
            *PAGE_KEY,
            "pos",
            "link",
            when(col("link").isNull(), col("failure")).alias("reason")
        )
    )


def filter_link_rows(listings: DataFrame) -> DataFrame:
    """Return the parsed listing rows that have a link."""
    return listings.filter(col("link").isNotNull()).drop("reason")


def skipped_pages(listings: DataFrame) -> DataFrame:
    """Return the parsed listing pages that have no links, with their skip reason."""
    return listings.filter(col("reason").isNotNull()).select(*PAGE_KEY, "reason")
