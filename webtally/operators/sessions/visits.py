"""Aggregate hits into visits, and compute the checkout funnel and cohort retention."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    bool_or,
    col,
    collect_set,
    count,
    count_if,
    datediff,
    explode,
    struct,
    trunc,
    when,
    xxhash64,
    zeroifnull,
)

from webtally.functions.dates import parse_compact_date
from webtally.functions.numbers import ratio
from webtally.operators.groups import apply_bloom_filter, lookup
from webtally.schemas import (
    ACTION,
    ADD_TO_CART,
    CHANNEL,
    CHECKOUT,
    PURCHASE,
    VIEW,
    VISIT_KEY,
    VISITOR,
)


def has_visit_key() -> Column:
    """Return a predicate for rows where both the visitor ID and the visit ID are non-null."""
    return col(VISITOR).isNotNull() & col("visitId").isNotNull()


def entry_channel() -> Column:
    """Return an aggregate expression for a visit's earliest non-null channel, with null times sorted last."""
    sort_key = struct(col("time").isNull(), "time", CHANNEL)
    return F.min(when(col(CHANNEL).isNotNull(), sort_key))[CHANNEL].alias(CHANNEL)


def summarise_visits(hits: DataFrame) -> DataFrame:
    """Aggregate hits to one row per visit. Duplicates don't affect the result, so no deduplication is needed."""
    return _aggregate_by_visit(hits)


def roll_up_visits(hits: DataFrame) -> DataFrame:
    """Return the `summarise_visits` columns plus `hit_rows`, the visit's distinct row count."""
    visits = _aggregate_by_visit(hits, count("*").alias("hit_rows")).join(
        _count_duplicate_hits(hits), list(VISIT_KEY), "left"
    )
    return visits.withColumn("hit_rows", col("hit_rows") - zeroifnull("surplus")).drop(
        "surplus"
    )


def _count_duplicate_hits(hits: DataFrame) -> DataFrame:
    """Count exact duplicate rows per visit, excluding first occurrences and omitting visits without duplicates.

    A row with a unique hash has no duplicates, so only the remaining rows are shuffled in full for comparison.
    """
    hashed = hits.filter(has_visit_key()).withColumn("_hash", xxhash64("*"))
    duplicate_hashes = hashed.groupBy("_hash").count().filter("count > 1")
    all_columns = [f"`{name}`" for name in hits.columns]
    row_counts = (
        apply_bloom_filter(hashed, duplicate_hashes, "_hash")
        .groupBy(*all_columns)
        .agg(count("*").alias("_copies"))
    )
    return (
        row_counts.filter("_copies > 1")
        .groupBy(*VISIT_KEY)
        .agg(F.sum(col("_copies") - 1).alias("surplus"))
    )


def _aggregate_by_visit(hits: DataFrame, *extra_aggs: Column) -> DataFrame:
    return (
        hits.filter(has_visit_key())
        .groupBy(*VISIT_KEY)
        .agg(
            *extra_aggs,
            entry_channel(),
            F.min(parse_compact_date()).alias("first_day"),
            F.max("timeOnSite").alias("time_on_site"),
            F.max("pageviews").alias("pageviews"),
            F.max("sessionQualityDim").alias("quality"),
            zeroifnull(F.max("totalTransactionRevenue")).alias("revenue"),
            bool_or(col(ACTION).eqNullSafe(PURCHASE)).alias("purchased"),
        )
    )


def compute_funnel(hits: DataFrame) -> DataFrame:
    """Count visits per channel that reach each funnel stage in order: view, add to cart, checkout, purchase.

    Hits are never sorted or collected per visit. The widest possible path runs from the first view to the last
    purchase, so the funnel is complete if the first add-to-cart after that view precedes the last checkout
    before that purchase.
    """
    hits = hits.filter(has_visit_key())
    hit_time = col("time")

    def action_time(action: str) -> Column:
        return when(col(ACTION) == action, hit_time)

    funnel_bounds = (
        hits.filter(col(ACTION).isin(VIEW, PURCHASE))
        .groupBy(*VISIT_KEY)
        .agg(
            F.min(action_time(VIEW)).alias("first_view"),
            F.max(action_time(PURCHASE)).alias("last_purchase"),
        )
    )
    events = hits.select(*VISIT_KEY, CHANNEL, ACTION, "time")
    is_mid_funnel = col(ACTION).isin(ADD_TO_CART, CHECKOUT)
    events = lookup(events.filter(is_mid_funnel), funnel_bounds, VISIT_KEY).unionByName(
        events.filter(col(ACTION).isNull() | ~is_mid_funnel), allowMissingColumns=True
    )
    first_cart_time = F.min(
        when(hit_time >= col("first_view"), action_time(ADD_TO_CART))
    )
    stages = {
        "viewed": F.min(action_time(VIEW)).isNotNull(),
        "carted": first_cart_time.isNotNull(),
        "checked_out": first_cart_time <= F.max(action_time(CHECKOUT)),
        "purchased": first_cart_time
        <= F.max(when(hit_time <= col("last_purchase"), action_time(CHECKOUT))),
    }
    visits = events.groupBy(*VISIT_KEY).agg(
        entry_channel(),
        *[condition.alias(stage) for stage, condition in stages.items()],
    )
    return visits.groupBy(CHANNEL).agg(
        count("*").alias("visits"), *[count_if(stage).alias(stage) for stage in stages]
    )


def compute_weekly_retention(hits: DataFrame) -> DataFrame:
    """Compute weekly retention for visitor cohorts defined by first active week. Weeks start on Monday."""
    # The collected set stays small: one entry per calendar week, regardless of the visitor's hit count.
    active_weeks = (
        hits.select(VISITOR, "date")
        .dropna()
        .distinct()
        .groupBy(VISITOR)
        .agg(collect_set(trunc(parse_compact_date(), "week")).alias("weeks"))
        .withColumn("cohort_week", array_min("weeks"))
        .select("cohort_week", explode("weeks").alias("week"))
    )
    weeks_since = (datediff("week", "cohort_week") / 7).cast("int").alias("weeks_since")
    return (
        active_weeks.groupBy("cohort_week", weeks_since)
        .agg(count("*").alias("visitors"))
        .withColumn(
            "cohort_size", F.max("visitors").over(Window.partitionBy("cohort_week"))
        )
        .withColumn("retention", ratio("visitors", "cohort_size"))
    )
