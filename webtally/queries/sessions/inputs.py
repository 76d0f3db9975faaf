"""Shared DataFrame readers and SQL fragments for session queries."""

from pyspark.sql import DataFrame, SparkSession

from webtally.operators.sessions.cleaning import apply_rules
from webtally.sources.tables import read_table


def read_raw_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw `session_hits` table."""
    return read_table(spark, data_dir, "session_hits")


def read_cleaned_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read `session_hits` and apply the cleaning rules, preserving the stored column types."""
    return apply_rules(read_raw_hits(spark, data_dir))


COUNTRY_SQL = """CASE country
    WHEN '(not set)' THEN 'Unknown'
    WHEN 'U.S. Virgin Islands' THEN 'United States'
    WHEN 'Aruba' THEN 'United States'
    WHEN 'Macedonia (FYROM)' THEN 'North Macedonia'
    WHEN 'Bosnia & Herzegovina' THEN 'Bosnia and Herzegovina'
    WHEN 'Curaçao' THEN 'Netherlands'
    ELSE country END"""

PRODUCT_SQL = """if(v2ProductName IN ('7&quot; Dog Frisbee', '7" Dog Frisbee'), '7 Dog Frisbee', v2ProductName)"""

DAY_SQL = """CASE WHEN regexp_full_match(date, '[0-9]{8}') AND date NOT LIKE '0000%'
    THEN try_strptime(date, '%Y%m%d')::DATE END"""

CLEANED_SQL = f"""(
SELECT * REPLACE (
    {COUNTRY_SQL} AS country, {PRODUCT_SQL} AS v2ProductName,
    coalesce(totalTransactionRevenue, 0) AS totalTransactionRevenue, coalesce(transactions, 0) AS transactions,
    coalesce(timeOnSite, 0) AS timeOnSite, coalesce(pageviews, 0) AS pageviews,
    coalesce(sessionQualityDim, 0) AS sessionQualityDim, coalesce(productRefundAmount, 0) AS productRefundAmount,
    coalesce(productQuantity, 0) AS productQuantity, coalesce(itemQuantity, 0) AS itemQuantity,
    coalesce(itemRevenue, 0) AS itemRevenue, coalesce(productRevenue, 0) AS productRevenue,
    coalesce(transactionRevenue, 0) AS transactionRevenue)
FROM session_hits WHERE productPrice IS DISTINCT FROM 0)"""

VISITS_SQL = f"""(
SELECT fullVisitorId, visitId, count(*) AS hit_rows,
    first(channelGrouping ORDER BY time NULLS LAST, channelGrouping) FILTER (channelGrouping IS NOT NULL)
        AS channelGrouping,
    min({DAY_SQL}) AS first_day, max(timeOnSite) AS time_on_site, max(pageviews) AS pageviews,
    max(sessionQualityDim) AS quality, coalesce(max(totalTransactionRevenue), 0) AS revenue,
    count(*) FILTER (eCommerceAction_type = '6') > 0 AS purchased
FROM (SELECT DISTINCT * FROM session_hits WHERE fullVisitorId IS NOT NULL AND visitId IS NOT NULL)
GROUP BY fullVisitorId, visitId)"""
