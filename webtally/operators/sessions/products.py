"""Revenue and refunds per product. Products are keyed by name, not by SKU."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    add_months,
    broadcast,
    col,
    count,
    count_if,
    expr,
    format_string,
    month,
    trunc,
    when,
    year,
)

from webtally.functions.dates import parse_compact_date
from webtally.functions.numbers import exact_sum
from webtally.operators.groups import cast_to_double, ranking_order, top_n_per_group
from webtally.operators.sessions.cleaning import filter_named_products
from webtally.runtime import materialize
from webtally.schemas import PRODUCT

AMOUNT_COLUMNS = {
    "total_revenue": "productRevenue",
    "total_qty": "productQuantity",
    "total_refund": "productRefundAmount",
}

# A product is flagged when its refunds exceed this percentage of its revenue.
REFUND_THRESHOLD_PERCENT = 10


def product_totals(sessions: DataFrame, keys: Sequence[str] = (PRODUCT,)) -> DataFrame:
    """Compute row count and exact revenue, quantity and refunds per product. Totals are additive across batches."""
    agg_exprs = [
        exact_sum(sessions, source).alias(name)
        for name, source in AMOUNT_COLUMNS.items()
    ]
    return (
        filter_named_products(sessions)
        .groupBy(*keys)
        .agg(count("*").alias("row_count"), *agg_exprs)
    )


def net_revenue() -> Column:
    """Return an expression for revenue minus refunds, for use on product totals."""
    return (col("total_revenue") - col("total_refund")).alias("net_revenue")


def has_high_refunds(threshold_percent: int = REFUND_THRESHOLD_PERCENT) -> Column:
    """Return a predicate for refunds exceeding `threshold_percent` of revenue, including any refund on zero revenue."""
    return col("total_refund") * 100 > col("total_revenue") * threshold_percent


def refund_flag(threshold_percent: int = REFUND_THRESHOLD_PERCENT) -> Column:
    """Return an expression that labels product totals `FLAGGED` for high refunds and `OK` otherwise."""
    return (
        when(has_high_refunds(threshold_percent), "FLAGGED")
        .otherwise("OK")
        .alias("refund_flag")
    )


def with_net_revenue(totals: DataFrame) -> DataFrame:
    """Add net revenue to product totals and cast the amounts to double."""
    return cast_to_double(
        totals.select("*", net_revenue()), *AMOUNT_COLUMNS, "net_revenue"
    )


def get_top_products(
    totals: DataFrame,
    limit: int = 10,
    threshold_percent: int = REFUND_THRESHOLD_PERCENT,
) -> DataFrame:
    """Return the top products in descending order of net revenue, with their refund flags."""
    products = totals.select(
        PRODUCT, *AMOUNT_COLUMNS, net_revenue(), refund_flag(threshold_percent)
    )
    return cast_to_double(
        products.orderBy(ranking_order("net_revenue", PRODUCT)).limit(limit),
        *AMOUNT_COLUMNS,
        "net_revenue",
    )


def rank_monthly_products(sessions: DataFrame, limit: int = 10) -> DataFrame:
    """Return each month's top products by net revenue, with their rank among all products in the previous month.

    Ranking a full month would sort it in a single task. The previous rank is instead computed by counting
    the products that ranked higher, which can be aggregated in parallel.
    """
    with_month = sessions.withColumn(
        "month", trunc(parse_compact_date(), "month")
    ).dropna(subset="month")
    totals = product_totals(with_month, ["month", PRODUCT])
    monthly = materialize(totals.select("month", PRODUCT, net_revenue(), refund_flag()))
    top_products = top_n_per_group(
        monthly, ["month"], ranking_order("net_revenue", PRODUCT), limit, "product_rank"
    )

    # Each of the three broadcast DataFrames has at most `limit` rows per calendar month.
    previous_month_keys = top_products.select(
        add_months("month", -1).alias("month"), PRODUCT
    )
    previous_revenue = monthly.join(
        broadcast(previous_month_keys), ["month", PRODUCT]
    ).selectExpr("month", f"{PRODUCT} AS leader", "net_revenue AS leader_revenue")
    ranks_higher = expr(
        f"net_revenue > leader_revenue OR net_revenue = leader_revenue AND {PRODUCT} < leader"
    )
    previous_ranks = (
        monthly.join(broadcast(previous_revenue), "month")
        .groupBy(add_months("month", 1).alias("month"), col("leader").alias(PRODUCT))
        .agg((count_if(ranks_higher) + 1).cast("int").alias("previous_rank"))
    )
    return top_products.join(
        broadcast(previous_ranks), ["month", PRODUCT], "left"
    ).select(
        format_string("%04d%02d", year("month"), month("month")).alias("month"),
        PRODUCT,
        "product_rank",
        col("net_revenue").cast("double"),
        "refund_flag",
        "previous_rank",
    )
