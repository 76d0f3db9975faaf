"""Compute per-URL and per-site metrics from the page request log."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    expr,
    length,
    min_by,
    struct,
    when,
)

from webtally.functions.dates import time_slot
from webtally.functions.responses import is_block_page, is_usable, response_outcome
from webtally.operators.groups import latest_per_group
from webtally.operators.ordered import OrderedGroups
from webtally.schemas import FETCH_ORDER

# Maps each outcome to its count column in the health report.
OUTCOME_COUNT_COLUMNS = {
    "transport_error": "transport_errors",
    "http_error": "http_errors",
    "no_body": "no_body",
    "blocked": "blocked",
    "ok": "ok",
}
RUN_GAP_MINUTES = 30


def classify_requests(responses: DataFrame) -> DataFrame:
    """Derive each request's `outcome` and drop the response body before any shuffle."""
    return responses.select(
        "site", *FETCH_ORDER, "elapsed_ms", response_outcome().alias("outcome")
    )


def parse_latest_pages(
    responses: DataFrame, parse_body: Callable[[Column], Column]
) -> DataFrame:
    """Return the parsed body of each URL's latest response as `found`, treating unusable responses as null bodies.

    Bodies are parsed in the scan stage, so only the parsed results are shuffled.
    """
    parsed = responses.select(
        "url", *FETCH_ORDER, parse_body(when(is_usable(), col("body"))).alias("found")
    )
    return latest_per_group(parsed, ["url"], FETCH_ORDER).select("url", "found")


def get_latest_outcomes(responses: DataFrame) -> DataFrame:
    """Return the attempt count and latest outcome for each URL."""
    outcome = response_outcome()
    body_chars = when(outcome == "ok", length("body")).alias("body_chars")
    attempts = responses.select(
        "url", *FETCH_ORDER, outcome.alias("outcome"), body_chars
    ).distinct()
    latest = F.max(struct(*FETCH_ORDER, "outcome", "body_chars")).alias("latest")
    url_stats = attempts.groupBy("url").agg(count("*").alias("attempts"), latest)
    return url_stats.select(
        "url", "latest.fetch_id", "attempts", "latest.outcome", "latest.body_chars"
    )


def find_block_episodes(responses: DataFrame, min_responses: int = 2) -> DataFrame:
    """Find episodes of consecutive block pages per site, with the time of the next unblocked response."""
    is_blocked = col("blocked")
    requests = responses.select(
        "site", *FETCH_ORDER, is_block_page().alias("blocked")
    ).distinct()
    # An episode and the response that ends it share the same count of preceding unblocked responses.
    numbered = (
        OrderedGroups.of(requests, ["site"], FETCH_ORDER)
        .count_before("stretch", ~is_blocked)
        .rows
    )
    episodes = numbered.groupBy("site", "stretch").agg(
        min_by("fetch_id", struct(*FETCH_ORDER)).alias("first_fetch_id"),
        F.min("fetched_at").alias("started_at"),
        F.max(when(is_blocked, col("fetched_at"))).alias("ended_at"),
        count_if(is_blocked).alias("responses"),
        F.min(when(~is_blocked, col("fetched_at"))).alias("next_at"),
    )
    return episodes.filter(col("responses") >= min_responses).drop("stretch")


def aggregate_health_windows(requests: DataFrame, minutes: int = 10) -> DataFrame:
    """Aggregate outcomes and mean latency per site and tumbling window from deduplicated `classify_requests` rows."""
    return requests.groupBy(
        "site", time_slot("fetched_at", minutes).alias("window_start")
    ).agg(
        count("*").alias("requests"),
        *[
            count_if(col("outcome") == outcome).alias(name)
            for outcome, name in OUTCOME_COUNT_COLUMNS.items()
        ],
        avg("elapsed_ms").alias("mean_elapsed_ms"),
    )


def build_activity_spans(
    requests: DataFrame, gap_minutes: int = RUN_GAP_MINUTES
) -> DataFrame:
    """Pre-aggregate deduplicated `classify_requests` rows into one span per site and time bucket.

    Buckets are `gap_minutes` wide, so a span cannot contain a gap long enough to split a run.
    """
    spans = requests.groupBy(
        "site", time_slot("fetched_at", gap_minutes).alias("slot")
    ).agg(
        F.min("fetched_at").alias("started_at"),
        F.max("fetched_at").alias("ended_at"),
        count("*").alias("requests"),
        count_if(col("outcome") == "ok").alias("usable"),
    )
    return spans.drop("slot")


def merge_spans(spans: DataFrame, gap_minutes: int = RUN_GAP_MINUTES) -> DataFrame:
    """Merge spans or existing runs that are at most `gap_minutes` apart into runs.

    Each site's window partition holds only a few rows per hour, regardless of request volume.
    """
    site_window = Window.partitionBy("site").orderBy("started_at")
    max_previous_end = F.max("ended_at").over(
        site_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_after_gap = col("started_at") > max_previous_end + expr(
        f"INTERVAL '{gap_minutes}' MINUTE"
    )
    runs = (
        spans.withColumn("after_gap", is_after_gap)
        .withColumn("run", count_if("after_gap").over(site_window))
        .groupBy("site", "run")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("requests").alias("requests"),
            F.sum("usable").alias("usable"),
        )
    )
    return runs.drop("run")
