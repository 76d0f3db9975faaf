"""Resolve redirects and traverse links between detail pages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_distinct, asc, col, concat, desc, lit, transform

from webtally.functions.markup import ElementMatcher, Selector, select_html
from webtally.functions.responses import is_usable
from webtally.operators.graphs import resolve_chains, compute_shortest_depths
from webtally.operators.groups import latest_per_group, top_n_per_group
from webtally.runtime import materialize, repartition_if_small
from webtally.schemas import FETCH_ORDER

DETAIL_PATH = "/encyclopedia/ips/"
ANCHORS = Selector([ElementMatcher("a", attribute="href")], take="href")


def final_addresses(redirects: DataFrame, max_hops: int = 20) -> DataFrame:
    """Resolve final URLs using the latest logged redirects. Cycles and chains over `max_hops` are marked `too_many`."""
    latest_first = [desc("seen_at"), asc("target")]
    latest_redirects = top_n_per_group(
        redirects.filter(col("target").isNotNull()), ["url"], latest_first, 1, "rank"
    )
    return resolve_chains(
        latest_redirects.selectExpr("url AS source", "target"), max_hops
    ).selectExpr(
        "source AS url",
        "if(hops IS NULL, 'too_many', 'resolved') AS outcome",
        "target AS final_url",
        "hops",
    )


def extract_outgoing_links(responses: DataFrame) -> DataFrame:
    """Extract the distinct detail page links (`targets`) from each URL's latest usable response."""
    usable = repartition_if_small(responses.filter(is_usable()))
    parsed = usable.select(
        "site", "url", *FETCH_ORDER, select_html("body", hrefs=ANCHORS).alias("found")
    )
    latest_pages = latest_per_group(parsed, ["url"], FETCH_ORDER)
    detail_paths = array_distinct(
        F.filter("found.hrefs", lambda href: href.startswith(DETAIL_PATH))
    )
    return latest_pages.select(
        "url",
        transform(detail_paths, lambda path: concat("site", path)).alias("targets"),
    )


def compute_link_depths(catalog: DataFrame, responses: DataFrame) -> DataFrame:
    """Compute the minimum link depth of every URL reachable from the catalog."""
    pages = materialize(extract_outgoing_links(responses))
    edges = pages.selectExpr("url AS source", "explode(targets) AS target")
    depths = compute_shortest_depths(
        catalog.selectExpr("link AS node"), edges
    ).withColumnRenamed("node", "url")
    fetched_urls = pages.select("url", lit(True).alias("has_page"))
    return depths.join(fetched_urls, "url", "left").fillna({"has_page": False})
