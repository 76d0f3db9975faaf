"""Revenue by country, marketing channel and day. All operators take cleaned sessions or their totals."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    count,
    grouping,
    row_number,
    unix_date,
    when,
)

from webtally.functions.dates import parse_compact_date
from webtally.functions.numbers import exact_sum, format_thousands, ratio
from webtally.operators.groups import (
    cast_to_double,
    ranking_order,
    lookup,
    top_n_per_group,
)
from webtally.schemas import CHANNEL, VISIT_KEY, VISITOR

REVENUE = "totalTransactionRevenue"


def sum_revenue_by_channel(sessions: DataFrame) -> DataFrame:
    """Compute row count and exact revenue per country and channel, the base grain for all rollups."""
    return sessions.groupBy("country", CHANNEL).agg(
        count("*").alias("row_count"),
        exact_sum(sessions, REVENUE).alias("total_revenue"),
    )


def sum_revenue_by_country(totals: DataFrame) -> DataFrame:
    """Roll up channel totals to exact revenue per country."""
    return totals.groupBy("country").agg(F.sum("total_revenue").alias("total_revenue"))


def get_top_country(totals: DataFrame) -> DataFrame:
    """Return the single highest-revenue country from channel totals."""
    return (
        sum_revenue_by_country(totals)
        .orderBy(ranking_order("total_revenue", "country"))
        .limit(1)
    )


def rank_top_country_channels(totals: DataFrame, limit: int = 5) -> DataFrame:
    """Rank the top channels in the highest-revenue country. The result is empty if that country is null."""
    top_country = get_top_country(totals).select("country").dropna()
    sort_keys = ranking_order("total_revenue", CHANNEL)
    top_channels = (
        lookup(totals, broadcast(top_country), ["country"], "inner")
        .orderBy(sort_keys)
        .limit(limit)
    )
    rank = row_number().over(Window.orderBy(sort_keys))
    return top_channels.select(
        CHANNEL, "country", rank.alias("channel_rank"), "total_revenue"
    )


def build_top_channels_report(sessions: DataFrame, limit: int = 5) -> DataFrame:
    """Return the highest-revenue country's top channels in rank order, with revenue formatted for display."""
    top_channels = rank_top_country_channels(sum_revenue_by_channel(sessions), limit)
    return top_channels.select(
        CHANNEL, "country", format_thousands("total_revenue").alias("total_revenue")
    )


def rank_channels_per_country(totals: DataFrame, limit: int = 5) -> DataFrame:
    """Return each country's top channels with their share of its total revenue."""
    top_channels = top_n_per_group(
        totals,
        ["country"],
        ranking_order("total_revenue", CHANNEL),
        limit,
        "channel_rank",
    )
    country_totals = sum_revenue_by_country(totals).withColumnRenamed(
        "total_revenue", "country_revenue"
    )
    share = ratio("total_revenue", "country_revenue").alias("country_share")
    ranked = lookup(top_channels, country_totals, ["country"]).select(
        "country", CHANNEL, "channel_rank", "total_revenue", share
    )
    return cast_to_double(ranked, "total_revenue")


def with_subtotals(totals: DataFrame) -> DataFrame:
    """Add country subtotals and a grand total to channel totals, with the aggregation level in `grain`."""
    grain = when(grouping("country") == 1, "all").when(
        grouping(CHANNEL) == 1, "country"
    )
    rollup = totals.rollup("country", CHANNEL).agg(
        grain.otherwise("channel").alias("grain"),
        F.sum("row_count").alias("row_count"),
        F.sum("total_revenue").cast("double").alias("total_revenue"),
    )
    return rollup.select("grain", *totals.columns)


def measure_revenue_overcount(sessions: DataFrame) -> DataFrame:
    """Compare revenue summed over all rows with revenue counted once per visit, for each country.

    The export repeats a visit's total on each of its rows, so a naive sum overstates revenue.
    """
    visits = (
        sessions.dropna(subset=list(VISIT_KEY))
        .groupBy("country", *VISIT_KEY)
        .agg(
            exact_sum(sessions, REVENUE).alias("row_revenue"),
            F.max(REVENUE).alias("visit_revenue"),
        )
    )
    country_totals = visits.groupBy("country").agg(
        count("*").alias("visits"),
        *[
            exact_sum(visits, name).cast("double").alias(name)
            for name in ("row_revenue", "visit_revenue")
        ],
    )
    return country_totals.withColumn("inflation", ratio("row_revenue", "visit_revenue"))


def daily_revenue(sessions: DataFrame) -> DataFrame:
    """Compute distinct visitors, revenue and rolling seven-day revenue per day and channel."""
    visitor_totals = sessions.groupBy("date", CHANNEL, VISITOR).agg(
        exact_sum(sessions, REVENUE).alias("revenue")
    )
    daily_totals = (
        visitor_totals.groupBy(parse_compact_date().alias("day"), CHANNEL)
        .agg(count(VISITOR).alias("visitors"), F.sum("revenue").alias("revenue"))
        .dropna(subset="day")
    )
    # Window partitions stay small: each channel has one row per calendar day, regardless of session volume.
    window_7d = (
        Window.partitionBy(CHANNEL).orderBy(unix_date("day")).rangeBetween(-6, 0)
    )
    return cast_to_double(
        daily_totals.withColumn("revenue_7d", F.sum("revenue").over(window_7d)),
        "revenue",
        "revenue_7d",
    )
