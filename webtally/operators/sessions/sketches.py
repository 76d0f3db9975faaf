"""Approximate aggregations using fixed-size, mergeable sketches, for metrics too expensive to compute exactly."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    nullifzero,
    percentile_approx,
    spark_partition_id,
    struct,
    substring,
    trim,
    xxhash64,
)

from webtally.functions.dates import parse_compact_date
from webtally.functions.text import ascii_lower
from webtally.operators.sessions.engagement import MEASURES
from webtally.schemas import CHANNEL, VISITOR

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def build_daily_visitor_sketches(hits: DataFrame, precision: int = 15) -> DataFrame:
    """Build a HyperLogLog sketch of visitors per channel and day (by default at most 32 KiB, 0.6% standard error)."""
    return (
        hits.filter(col(VISITOR).isNotNull())
        .groupBy(CHANNEL, "date")
        .agg(
            count("*").alias("row_count"),
            # Hash the ID first because the sketch ignores empty strings.
            hll_sketch_agg(xxhash64(VISITOR), precision).alias("sketch"),
        )
        .filter(parse_compact_date().isNotNull())
    )


def estimate_visitors_by_period(sketches: DataFrame) -> DataFrame:
    """Merge daily sketches to estimate distinct visitors per channel, for each month and overall (`all`)."""
    periods = explode(array(substring("date", 1, 6), lit("all")))
    return (
        sketches.withColumn("period", periods)
        .groupBy(CHANNEL, "period")
        .agg(
            F.sum("row_count").alias("row_count"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("visitors"),
        )
    )


def estimate_engagement_quantiles(
    sessions: DataFrame, accuracy: int = 2000
) -> DataFrame:
    """Estimate quantiles per channel and measure, ignoring null and 0, with a rank error of at most 1 / `accuracy`."""
    summaries = [
        struct(
            lit(name).alias("measure"),
            count(nullifzero(name)).alias("value_count"),
            percentile_approx(
                nullifzero(name), list(QUANTILES.values()), accuracy
            ).alias("points"),
        )
        for name in MEASURES.values()
    ]
    quantile_columns = [
        get("points", index).alias(name) for index, name in enumerate(QUANTILES)
    ]
    return (
        sessions.groupBy(CHANNEL)
        .agg(array(*summaries).alias("summaries"))
        .select(CHANNEL, inline("summaries"))
        .filter("value_count > 0")
        .select(CHANNEL, "measure", "value_count", *quantile_columns)
    )


def find_frequent_keywords(
    hits: DataFrame, min_share: float = 0.005, num_buckets: int = 256
) -> DataFrame:
    """Return every keyword with at least `min_share` of all searches, and none below 80% of that threshold.

    Counts come from a frequent-items sketch sized to keep the error under 10% of the threshold. Per-partition
    sketches are merged in two stages, so the final task receives at most `num_buckets` sketches.
    """
    keywords = hits.select(ascii_lower(trim("searchKeyword")).alias("keyword")).filter(
        "keyword <> ''"
    )
    top_k = math.ceil(2 / min_share)
    max_items_tracked = math.ceil(50 / min_share)
    sketches = keywords.groupBy(spark_partition_id() % num_buckets).agg(
        count("*").alias("searches"),
        expr(f"approx_top_k_accumulate(keyword, {max_items_tracked}) AS sketch"),
    )
    top_k_expr = f"approx_top_k_estimate(approx_top_k_combine(sketch, {max_items_tracked}), {top_k}) AS top"
    summary = sketches.groupBy(lit(True)).agg(
        F.sum("searches").alias("total"), expr(top_k_expr)
    )
    return (
        summary.select("total", inline("top").alias("keyword", "searches"))
        .filter(col("searches") >= col("total") * (0.9 * min_share))
        .drop("total")
    )
