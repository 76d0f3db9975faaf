"""Visitor engagement metrics such as time on site and page views. Both null and 0 are treated as missing.

Missing values are imputed with the column mean. Because that mean requires a full scan, rows are first
aggregated into additive sums per visitor, and the imputed averages are derived from those. The table is
scanned once, and the same aggregates work for streaming.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count, count_if, desc, expr, nullifzero

from webtally.functions.numbers import exact_sum, mean_exceeds, ratio
from webtally.operators.groups import lookup, with_global_aggregates
from webtally.schemas import CHANNEL, VISITOR

MEASURES = {"time": "timeOnSite", "views": "pageviews", "quality": "sessionQualityDim"}
_SUM_COLUMNS = [
    f"{measure}_{suffix}" for measure in MEASURES for suffix in ("sum", "known")
]


def aggregate_engagement(
    sessions: DataFrame, keys: Sequence[str] = (VISITOR,)
) -> DataFrame:
    """Compute `row_count` and the sum and count of each measure's non-missing values, grouped by `keys`."""
    agg_exprs = [count("*").alias("row_count")]
    for measure, column in MEASURES.items():
        agg_exprs.append(exact_sum(sessions, column).alias(f"{measure}_sum"))
        agg_exprs.append(expr(f"count_if({column} <> 0) AS {measure}_known"))
    return sessions.groupBy(*keys).agg(*agg_exprs)


def compute_known_means(sessions: DataFrame) -> DataFrame:
    """Return one row with the mean of each measure's non-missing values, or null if it has none."""
    return aggregate_engagement(sessions, ()).select(
        [
            ratio(f"{measure}_sum", f"{measure}_known").alias(f"mean_{measure}")
            for measure in MEASURES
        ]
    )


def impute_means(sessions: DataFrame) -> DataFrame:
    """Replace missing engagement values with the column mean."""
    imputed_columns = {
        column: coalesce(nullifzero(column).cast("double"), f"mean_{measure}")
        for measure, column in MEASURES.items()
    }
    return (
        with_global_aggregates(sessions, compute_known_means(sessions))
        .withColumns(imputed_columns)
        .select(sessions.columns)
    )


def build_visitor_profiles(totals: DataFrame) -> DataFrame:
    """Return each visitor's imputed averages with the global means, which are weighted by row, not by visitor."""
    return with_global_aggregates(totals, _aggregate_baseline_sums(totals)).select(
        VISITOR,
        "row_count",
        *map(_imputed_average, MEASURES),
        _baseline_mean("time"),
        _baseline_mean("views"),
    )


def long_stay_visitors(totals: DataFrame) -> DataFrame:
    """Return visitors with above-average time on site and below-average page views, longest time first."""
    visitors = with_global_aggregates(totals, _aggregate_baseline_sums(totals)).filter(
        _is_long_stay_few_pages()
    )
    return longest_stay_first(
        visitors.select(VISITOR, *map(_imputed_average, MEASURES))
    )


def longest_stay_first(visitors: DataFrame) -> DataFrame:
    """Sort visitors by descending average time on site, breaking ties by ascending visitor ID."""
    return visitors.orderBy(desc("avg_time"), VISITOR)


def long_stay_share_by_channel(sessions: DataFrame) -> DataFrame:
    """Compute each channel's share of identified visitors above its mean time on site and below its mean views."""
    totals = aggregate_engagement(sessions.dropna(subset=VISITOR), [CHANNEL, VISITOR])
    channels = (
        lookup(totals, _aggregate_baseline_sums(totals, [CHANNEL]), [CHANNEL])
        .groupBy(CHANNEL, _baseline_mean("time"), _baseline_mean("views"))
        .agg(
            count("*").alias("visitors"),
            count_if(_is_long_stay_few_pages()).alias("long_stay_visitors"),
        )
    )
    return channels.withColumn("share", ratio("long_stay_visitors", "visitors"))


def _aggregate_baseline_sums(totals: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    return totals.groupBy(*keys).agg(
        *[expr(f"sum({name}) AS all_{name}") for name in ["row_count", *_SUM_COLUMNS]]
    )


def _baseline_mean(measure: str) -> Column:
    return ratio(f"all_{measure}_sum", f"all_{measure}_known").alias(f"mean_{measure}")


def _imputed_average(measure: str) -> Column:
    missing_count = col("row_count") - col(f"{measure}_known")
    average = ratio(f"{measure}_sum", "row_count") + ratio(
        missing_count, "row_count"
    ) * _baseline_mean(measure)
    return average.alias(f"avg_{measure}")


def _is_long_stay_few_pages() -> Column:
    """Return a predicate for above-average time on site and below-average page views.

    Imputed values equal the baseline mean, so only non-missing values affect the comparison.
    """

    def sum_and_count(prefix: str) -> tuple[Column, Column]:
        return col(f"{prefix}_sum"), col(f"{prefix}_known")

    return mean_exceeds(
        *sum_and_count("time"), *sum_and_count("all_time")
    ) & mean_exceeds(*sum_and_count("all_views"), *sum_and_count("views"))
