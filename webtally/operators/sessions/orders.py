"""Order reconciliation and market basket analysis."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from webtally.functions.numbers import exact_sum
from webtally.operators.groups import cast_to_double, lookup, with_global_aggregates
from webtally.runtime import materialize
from webtally.schemas import ACTION, PRODUCT, PURCHASE

ORDER = "transactionId"


def reconcile_orders(hits: DataFrame) -> DataFrame:
    """Deduplicate rows, then reconcile each order's stated total with its purchase lines and refunds."""
    order_hits = hits.filter(col(ORDER).isNotNull()).distinct()
    is_purchase = col(ACTION) == PURCHASE
    order_hits = order_hits.withColumn(
        "line_revenue", when(is_purchase, col("productRevenue"))
    )
    orders = order_hits.groupBy(ORDER).agg(
        count_if(is_purchase).alias("lines"),
        exact_sum(order_hits, "line_revenue").alias("line_revenue"),
        exact_sum(order_hits, "productRefundAmount").alias("refunded"),
        F.max("transactionRevenue").alias("stated_revenue"),
    )
    difference = col("stated_revenue") - col("line_revenue")
    status = (
        when(col("lines") == 0, "no_purchase")
        .when(col("refunded") > col("line_revenue"), "over_refunded")
        .when(col("stated_revenue").isNull(), "no_total")
        .when(difference != 0, "differs")
        .otherwise("matches")
    )
    reconciled = orders.withColumns({"difference": difference, "finding": status})
    return cast_to_double(
        reconciled, "line_revenue", "refunded", "stated_revenue", "difference"
    )


def find_frequent_product_pairs(hits: DataFrame, block_size: int = 256) -> DataFrame:
    """Return product pairs that co-occur in at least two orders, with their lift."""
    purchases = hits.filter(
        (col(ACTION) == PURCHASE) & col(ORDER).isNotNull() & col(PRODUCT).isNotNull()
    )
    items = purchases.select(ORDER, col(PRODUCT).alias("product")).distinct()
    basket_sizes = items.groupBy(ORDER).agg(count("*").alias("size"))
    # Key each basket by (size, order ID) so that baskets compare by size first.
    items = materialize(
        lookup(items, basket_sizes, [ORDER]).select(
            "product", struct("size", ORDER).alias("basket")
        )
    )
    order_count = items.agg(count_distinct(f"basket.{ORDER}").alias("all_orders"))
    pairs = with_global_aggregates(
        _find_cooccurring_pairs(items, block_size), order_count
    )
    lift = expr(
        "double(orders_both) * all_orders / (double(orders_a) * orders_b) AS lift"
    )
    return pairs.select(
        "product_a", "product_b", "orders_both", "orders_a", "orders_b", lift
    )


def _find_cooccurring_pairs(items: DataFrame, block_size: int) -> DataFrame:
    """Find product pairs using an exact overlap join with a prefix filter (Chaudhuri, Ganti and Kaushik, 2006).

    If two products share two baskets, at least one of them is not the largest basket of either product. Each
    product can therefore be excluded from its largest basket before candidate generation, which eliminates an
    oversized basket entirely. This misses at most one shared basket per pair, which a lookup adds back to the count.
    """
    product_stats = items.groupBy("product").agg(
        count("*").alias("orders"), F.max("basket").alias("largest")
    )
    prefix_items = lookup(items, product_stats, ["product"]).filter("basket < largest")

    # Salt the self-join by splitting the remaining large baskets into blocks, spreading them across tasks.
    large_baskets = (
        prefix_items.filter(col("basket.size") > block_size).groupBy("basket").count()
    )
    prefix_items = lookup(prefix_items, large_baskets, ["basket"])
    num_blocks = coalesce(ceil(col("count") / block_size), lit(1))
    product_columns = ("product", "orders", "largest")
    left = prefix_items.withColumn("block", pmod(xxhash64("product"), num_blocks))
    right = prefix_items.withColumn("block", explode(sequence(lit(0), num_blocks - 1)))
    candidates = (
        left.withColumnsRenamed({name: f"{name}_a" for name in product_columns})
        .join(
            right.withColumnsRenamed({name: f"{name}_b" for name in product_columns}),
            ["basket", "block"],
        )
        .filter("product_a < product_b")
        .groupBy(*[f"{name}_{side}" for name in product_columns for side in "ab"])
        .agg(count("*").alias("seen"))
    )

    keyed_candidates = candidates.selectExpr(
        "*",
        "least(largest_a, largest_b) AS basket",
        "if(largest_a < largest_b, product_b, product_a) AS product",
    )
    pair_counts = lookup(
        keyed_candidates, items.withColumn("shared", lit(1)), ["basket", "product"]
    )
    return pair_counts.withColumn(
        "orders_both", col("seen") + zeroifnull("shared")
    ).filter("orders_both >= 2")
