"""Product and order queries: sales, refunds and product name matching."""

from pyspark.sql import DataFrame, SparkSession

from webtally.operators.sessions import orders, product_names, products
from webtally.operators.sessions.cleaning import drop_zero_prices, normalise_spellings
from webtally.plans.session_tables import ProductTotals
from webtally.queries.sessions.inputs import (
    CLEANED_SQL,
    DAY_SQL,
    PRODUCT_SQL,
    read_cleaned_hits,
    read_raw_hits,
)
from webtally.runtime import create_scratch_folder
from webtally.schemas import REQUIRED_COLUMNS
from webtally.streaming.replay import DEFAULT_NUM_BATCHES, BatchedTableSource, replay
from webtally.streaming.sessions import RefundFlags

PRODUCT_SUMS_SQL = f"""(
SELECT v2ProductName, count(*) AS row_count, sum(productRevenue) AS sold, sum(productQuantity) AS units,
    sum(productRefundAmount) AS refunded
FROM {CLEANED_SQL} WHERE v2ProductName IS NOT NULL GROUP BY ALL)"""


def product_net_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten products by revenue net of refunds, flagging those with refunds above 10% of revenue."""
    return products.get_top_products(
        products.product_totals(read_cleaned_hits(spark, data_dir))
    )


PRODUCT_NET_REVENUE_SQL = f"""
SELECT v2ProductName, sold::DOUBLE AS total_revenue, units::DOUBLE AS total_qty, refunded::DOUBLE AS total_refund,
    (sold - refunded)::DOUBLE AS net_revenue, if(refunded * 10 > sold, 'FLAGGED', 'OK') AS refund_flag
FROM {PRODUCT_SUMS_SQL} ORDER BY sold - refunded DESC, v2ProductName LIMIT 10
"""


def product_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue, quantity, refunds and net revenue per product."""
    return products.with_net_revenue(
        products.product_totals(read_cleaned_hits(spark, data_dir))
    )


PRODUCT_TOTALS_SQL = f"""
SELECT v2ProductName, row_count, sold::DOUBLE AS total_revenue, units::DOUBLE AS total_qty,
    refunded::DOUBLE AS total_refund, (sold - refunded)::DOUBLE AS net_revenue
FROM {PRODUCT_SUMS_SQL}
"""


def incremental_product_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge hits into the stored product totals one batch at a time and return the final totals."""
    totals = ProductTotals(spark, create_scratch_folder(spark, "product-totals"))
    source = BatchedTableSource(
        read_raw_hits(spark, data_dir).select(
            *REQUIRED_COLUMNS, *products.AMOUNT_COLUMNS.values()
        )
    )
    for batch_id in range(DEFAULT_NUM_BATCHES):
        totals.add(source.deliver(batch_id), batch=str(batch_id))
    return totals.read()


INCREMENTAL_PRODUCT_TOTALS_SQL = PRODUCT_TOTALS_SQL


def stream_refund_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track all products whose refunds exceed 10% of their revenue over the hit stream."""
    job = RefundFlags(spark, create_scratch_folder(spark, "refund-flags"))
    return replay(job, read_raw_hits(spark, data_dir).select(*job.columns))


STREAM_REFUND_FLAGS_SQL = f"""
SELECT v2ProductName, sold::DOUBLE AS total_revenue, refunded::DOUBLE AS total_refund,
    (sold - refunded)::DOUBLE AS net_revenue
FROM {PRODUCT_SUMS_SQL} WHERE refunded * 10 > sold
"""


def monthly_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's top ten products by net revenue, with refund flags and the previous month's rank."""
    return products.rank_monthly_products(read_cleaned_hits(spark, data_dir))


MONTHLY_TOP_PRODUCTS_SQL = f"""
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY first_day ORDER BY sold - refunded DESC, v2ProductName)::INT AS place
    FROM (
        SELECT date_trunc('month', {DAY_SQL}) AS first_day, v2ProductName, sum(productRevenue) AS sold,
            sum(productRefundAmount) AS refunded
        FROM {CLEANED_SQL} WHERE first_day IS NOT NULL AND v2ProductName IS NOT NULL GROUP BY ALL))
SELECT strftime(a.first_day, '%Y%m') AS month, a.v2ProductName, a.place AS product_rank,
    (a.sold - a.refunded)::DOUBLE AS net_revenue, if(a.refunded * 10 > a.sold, 'FLAGGED', 'OK') AS refund_flag,
    b.place AS previous_rank
FROM ranked AS a LEFT JOIN ranked AS b
    ON a.v2ProductName = b.v2ProductName AND a.first_day = b.first_day + INTERVAL 1 MONTH
WHERE a.place <= 10
"""


def reconcile_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each order's reported total against its line items and refunds, and classify the result."""
    return orders.reconcile_orders(read_raw_hits(spark, data_dir))


RECONCILE_TRANSACTIONS_SQL = """
SELECT transactionId, lines, sold::DOUBLE AS line_revenue, back::DOUBLE AS refunded,
    stated::DOUBLE AS stated_revenue, (stated - sold)::DOUBLE AS difference,
    CASE WHEN lines = 0 THEN 'no_purchase' WHEN back > sold THEN 'over_refunded'
        WHEN stated IS NULL THEN 'no_total' WHEN stated <> sold THEN 'differs' ELSE 'matches' END AS finding
FROM (
    SELECT transactionId, count(*) FILTER (eCommerceAction_type = '6') AS lines,
        coalesce(sum(productRevenue) FILTER (eCommerceAction_type = '6'), 0) AS sold,
        coalesce(sum(productRefundAmount), 0) AS back, max(transactionRevenue) AS stated
    FROM (SELECT DISTINCT * FROM session_hits WHERE transactionId IS NOT NULL) GROUP BY ALL)
"""


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product pairs bought together in at least two orders and compute their lift."""
    return orders.find_frequent_product_pairs(
        normalise_spellings(read_raw_hits(spark, data_dir))
    )


PRODUCTS_BOUGHT_TOGETHER_SQL = f"""
WITH items AS (
    SELECT *, count(*) OVER (PARTITION BY product) AS orders FROM (
        SELECT DISTINCT transactionId, {PRODUCT_SQL} AS product FROM session_hits
        WHERE eCommerceAction_type = '6' AND transactionId IS NOT NULL AND v2ProductName IS NOT NULL))
SELECT a.product AS product_a, b.product AS product_b, count(*) AS orders_both, a.orders AS orders_a,
    b.orders AS orders_b, count(*) * (SELECT count(DISTINCT transactionId) FROM items) / (a.orders * b.orders) AS lift
FROM items AS a JOIN items AS b ON a.transactionId = b.transactionId AND a.product < b.product
GROUP BY a.product, b.product, a.orders, b.orders HAVING count(*) >= 2
"""


def product_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map product names that differ only in HTML entities, case, whitespace or punctuation to a canonical name."""
    return product_names.find_spelling_variants(read_raw_hits(spark, data_dir))


PRODUCT_SPELLING_VARIANTS_SQL = r"""
SELECT *, first(v2ProductName) OVER (PARTITION BY match_key ORDER BY row_count DESC, v2ProductName) AS canonical_name
FROM (
    SELECT v2ProductName, regexp_replace(
        translate(regexp_replace(v2ProductName, '&quot;|&amp;|&#39;', '', 'g'),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^a-z0-9\x{80}-\x{10FFFF}]', '', 'g') AS match_key, count(*) AS row_count
    FROM session_hits GROUP BY ALL)
WHERE match_key <> '' QUALIFY count(*) OVER (PARTITION BY match_key) > 1
"""


def product_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group product names connected by shared SKUs, so renamed and misspelt products are aggregated together."""
    return product_names.build_identity_groups(
        drop_zero_prices(read_raw_hits(spark, data_dir))
    )


PRODUCT_IDENTITY_GROUPS_SQL = """
WITH RECURSIVE pairs AS (
    SELECT v2ProductName AS name, productSKU AS sku,
        coalesce(sum(productRevenue), 0) - coalesce(sum(productRefundAmount), 0) AS net
    FROM session_hits WHERE v2ProductName IS NOT NULL AND productPrice IS DISTINCT FROM 0 GROUP BY ALL),
reach (name, other) AS (
    SELECT name, name FROM pairs
    UNION
    SELECT reach.name, b.name FROM reach JOIN pairs AS a ON a.name = reach.other JOIN pairs AS b USING (sku)),
members AS (SELECT name, min(other) AS group_name FROM reach GROUP BY name)
SELECT name AS v2ProductName, totals.* FROM members JOIN (
    SELECT group_name, count(DISTINCT name) AS group_names, count(DISTINCT sku) AS group_skus,
        sum(net)::DOUBLE AS group_net_revenue
    FROM members JOIN pairs USING (name) GROUP BY group_name) AS totals USING (group_name)
"""
