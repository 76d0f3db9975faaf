"""Extract titles from detail pages and track how they change over time."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    get,
    greatest,
    lit,
    sequence,
    when,
)

from webtally.functions.markup import ElementMatcher, Selector, select_html
from webtally.functions.numbers import ratio
from webtally.functions.responses import is_usable
from webtally.operators.catalog.frontier import LISTING_URL_MARKER
from webtally.operators.ordered import OrderedGroups
from webtally.runtime import repartition_if_small
from webtally.schemas import FETCH_ORDER, MISSING_TITLE

# Title selectors in priority order: h1.title, .info-box h2, #main-title, meta[property="og:title"].
TITLE_SELECTORS = {
    "h1_text": Selector([ElementMatcher("h1", "title")]),
    "h2_text": Selector(
        [ElementMatcher("h2")], inside=ElementMatcher(css_class="info-box")
    ),
    "id_text": Selector([ElementMatcher(attribute="id", equals="main-title")]),
    "og_title": Selector(
        [ElementMatcher("meta", attribute="property", equals="og:title")],
        take="content",
    ),
}


def _is_valid_candidate(col_name: str) -> Column:
    """Check whether a title candidate is valid. `N/A` is always rejected, an empty string only for `h1_text`."""
    return ~col(col_name).isin(
        [MISSING_TITLE, ""] if col_name == "h1_text" else [MISSING_TITLE]
    )


def select_title() -> Column:
    """Return the first valid title candidate, defaulting to `N/A`."""
    return coalesce(
        *[when(_is_valid_candidate(name), col(name)) for name in TITLE_SELECTORS],
        lit(MISSING_TITLE),
    )


def select_title_source() -> Column:
    """Return the name of the first valid title candidate, defaulting to `none`."""
    return coalesce(
        *[when(_is_valid_candidate(name), name) for name in TITLE_SELECTORS],
        lit("none"),
    )


def title_candidates(body: Column | str) -> Column:
    """Extract the matches for each title selector. Return null for a null body."""
    return select_html(body, **TITLE_SELECTORS)


def resolve_titles(pages: DataFrame) -> DataFrame:
    """Replace the `title_candidates` result in `found` with one column per candidate and the selected `title`.

    The title is `N/A` when `found` is null.
    """
    candidates = pages.withColumns(
        {name: get(f"found.{name}", 0) for name in TITLE_SELECTORS}
    )
    return candidates.withColumn("title", select_title()).drop("found")


def parse_titles(pages: DataFrame) -> DataFrame:
    """Replace `body` with the four title candidates and the selected `title`."""
    return resolve_titles(
        pages.withColumn("found", title_candidates("body")).drop("body")
    )


def filter_detail_pages(responses: DataFrame) -> DataFrame:
    """Return the usable responses in a request log, excluding listing pages."""
    usable = responses.filter(~col("url").contains(LISTING_URL_MARKER) & is_usable())
    return usable.select("site", "url", *FETCH_ORDER, "body")


def extract_logged_titles(responses: DataFrame) -> DataFrame:
    """Extract the titles of all logged detail pages in the scan stage, without deduplicating."""
    return parse_titles(repartition_if_small(filter_detail_pages(responses)))


def compute_selector_coverage(titles: DataFrame) -> DataFrame:
    """Compute each title selector's share of responses per site. A shift in shares indicates a layout change."""
    is_empty = (col("title") == "").alias("is_empty")
    counts = (
        titles.select(
            "fetch_id", "site", select_title_source().alias("source"), is_empty
        )
        .distinct()
        .groupBy("site", "source")
        .agg(count("*").alias("responses"), count_if("is_empty").alias("empty_titles"))
    )
    return counts.withColumn(
        "share", ratio("responses", F.sum("responses").over(Window.partitionBy("site")))
    )


def build_title_history(titles: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each page's title, with version numbers and validity periods."""
    observations = (
        titles.filter(col("title") != MISSING_TITLE)
        .select("url", *FETCH_ORDER, "title")
        .distinct()
    )
    has_changed = ~col("title").eqNullSafe(col("previous"))
    versioned = (
        OrderedGroups.of(observations, ["url"], FETCH_ORDER)
        .last_before("previous", col("title"))
        .count_before("earlier", has_changed)
        .rows.withColumn("own", col("earlier") + has_changed.cast("int"))
    )
    # Also assign each version's first observation to the previous version, to set that version's `valid_to`.
    affected_versions = explode(sequence(greatest("earlier", lit(1)), "own"))
    is_own_version = col("concerned") == col("own")
    return (
        versioned.withColumn("concerned", affected_versions)
        .groupBy("url", col("concerned").cast("int").alias("version"))
        .agg(
            F.min(when(is_own_version, col("title"))).alias("title"),
            F.min("fetched_at").alias("valid_from"),
            F.min(when(~is_own_version, col("fetched_at"))).alias("valid_to"),
            count_if(is_own_version).alias("fetches"),
        )
    )
