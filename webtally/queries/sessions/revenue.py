"""Revenue queries by country, channel and day."""

from pyspark.sql import DataFrame, SparkSession

from webtally.operators.groups import cast_to_double
from webtally.operators.sessions import revenue
from webtally.operators.sessions.cleaning import clean_hits
from webtally.operators.sql import run_sql
from webtally.plans.session_tables import DailyRevenue
from webtally.queries.sessions.inputs import (
    CLEANED_SQL,
    DAY_SQL,
    read_cleaned_hits,
    read_raw_hits,
)
from webtally.runtime import create_scratch_folder
from webtally.streaming.replay import replay
from webtally.streaming.sessions import ChannelLeaderboard

RANKED_CHANNELS_SQL = f"""(
SELECT *, row_number() OVER (PARTITION BY country ORDER BY amount DESC, channelGrouping)::INT AS channel_rank,
    sum(amount) OVER (PARTITION BY country) AS country_amount
FROM (SELECT country, channelGrouping, sum(totalTransactionRevenue) AS amount FROM {CLEANED_SQL} GROUP BY ALL))"""

LEADERBOARD_SQL = f"""(
SELECT * FROM {RANKED_CHANNELS_SQL}
QUALIFY dense_rank() OVER (ORDER BY country_amount DESC, country) = 1 AND country IS NOT NULL
    AND channel_rank <= 5)"""


def top_country_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five marketing channels by revenue in the highest-revenue country."""
    return revenue.build_top_channels_report(read_cleaned_hits(spark, data_dir))


TOP_COUNTRY_CHANNELS_SQL = f"""
SELECT channelGrouping, country, format('{{:,}}', amount) AS total_revenue FROM {LEADERBOARD_SQL} ORDER BY channel_rank
"""


def stream_top_country_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the top five channels in the highest-revenue country over the hit stream."""
    job = ChannelLeaderboard(spark, create_scratch_folder(spark, "leaderboard"))
    return replay(job, read_raw_hits(spark, data_dir).select(*job.columns))


STREAM_TOP_COUNTRY_CHANNELS_SQL = f"""
SELECT channelGrouping, country, channel_rank, amount::DOUBLE AS total_revenue FROM {LEADERBOARD_SQL}
"""


def top_channels_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five channels per country, with their share of the country's revenue."""
    return revenue.rank_channels_per_country(
        revenue.sum_revenue_by_channel(read_cleaned_hits(spark, data_dir))
    )


TOP_CHANNELS_PER_COUNTRY_SQL = f"""
SELECT country, channelGrouping, channel_rank, amount::DOUBLE AS total_revenue,
    amount / nullif(country_amount, 0) AS country_share
FROM {RANKED_CHANNELS_SQL} WHERE channel_rank <= 5
"""


def revenue_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total revenue per country."""
    return cast_to_double(
        revenue.sum_revenue_by_country(
            revenue.sum_revenue_by_channel(read_cleaned_hits(spark, data_dir))
        ),
        "total_revenue",
    )


REVENUE_BY_COUNTRY_SQL = f"""
SELECT country, sum(totalTransactionRevenue)::DOUBLE AS total_revenue FROM {CLEANED_SQL} GROUP BY country
"""


def top_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the single highest-revenue country, which may be null."""
    return cast_to_double(
        revenue.get_top_country(
            revenue.sum_revenue_by_channel(read_cleaned_hits(spark, data_dir))
        ),
        "total_revenue",
    )


TOP_COUNTRY_SQL = (
    f"{REVENUE_BY_COUNTRY_SQL} ORDER BY total_revenue DESC, country LIMIT 1"
)


def revenue_by_country_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up revenue by country and channel, with country subtotals and a grand total."""
    return revenue.with_subtotals(
        revenue.sum_revenue_by_channel(read_cleaned_hits(spark, data_dir))
    )


REVENUE_BY_COUNTRY_CHANNEL_SQL = f"""
SELECT CASE grouping(country, channelGrouping) WHEN 0 THEN 'channel' WHEN 1 THEN 'country' ELSE 'all' END AS grain,
    country, channelGrouping, count(*) AS row_count, sum(totalTransactionRevenue)::DOUBLE AS total_revenue
FROM {CLEANED_SQL} GROUP BY ROLLUP (country, channelGrouping) HAVING count(*) > 0
"""


def revenue_once_per_visit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the revenue overcount per country caused by visit totals repeating on every hit."""
    return revenue.measure_revenue_overcount(read_cleaned_hits(spark, data_dir))


REVENUE_ONCE_PER_VISIT_SQL = f"""
SELECT country, count(*) AS visits, sum(summed)::DOUBLE AS row_revenue, sum(once)::DOUBLE AS visit_revenue,
    sum(summed) / nullif(sum(once), 0) AS inflation
FROM (
    SELECT country, sum(totalTransactionRevenue) AS summed, max(totalTransactionRevenue) AS once
    FROM {CLEANED_SQL} WHERE fullVisitorId IS NOT NULL AND visitId IS NOT NULL
    GROUP BY country, fullVisitorId, visitId)
GROUP BY country
"""


def daily_channel_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the table of daily revenue per channel, with a trailing seven-day total."""
    table = DailyRevenue(spark, create_scratch_folder(spark, "daily-revenue"))
    table.rebuild(read_raw_hits(spark, data_dir))
    return table.read()


DAILY_CHANNEL_REVENUE_SQL = f"""
SELECT *, sum(revenue) OVER (PARTITION BY channelGrouping ORDER BY day RANGE INTERVAL 6 DAYS PRECEDING) AS revenue_7d
FROM (
    SELECT {DAY_SQL} AS day, channelGrouping, count(DISTINCT fullVisitorId) AS visitors,
        sum(totalTransactionRevenue)::DOUBLE AS revenue
    FROM {CLEANED_SQL} WHERE day IS NOT NULL GROUP BY ALL)
"""


CHANNEL_SHARES_STATEMENT = """
WITH channels AS (
    SELECT channelGrouping, count(*) AS row_count, count(DISTINCT fullVisitorId) AS visitors,
        sum(totalTransactionRevenue) AS total_revenue
    FROM df GROUP BY channelGrouping)
SELECT c.*, c.total_revenue / nullif((SELECT sum(total_revenue) FROM channels), 0) AS revenue_share
FROM channels AS c
"""


def sql_over_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute row count, visitors and revenue share per channel using SQL over the cleaned table `df`."""
    return run_sql(
        spark,
        CHANNEL_SHARES_STATEMENT,
        {"df": clean_hits(read_raw_hits(spark, data_dir))},
    )


SQL_OVER_TABLES_SQL = f"""
WITH df AS {CLEANED_SQL}
SELECT * REPLACE (total_revenue::DOUBLE AS total_revenue) FROM ({CHANNEL_SHARES_STATEMENT})
"""
