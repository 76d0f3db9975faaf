"""Visitor engagement queries: time on site, page views and search keywords."""

from pyspark.sql import DataFrame, SparkSession

from webtally.operators.sessions import engagement, sketches
from webtally.plans.session_tables import VisitorSketches
from webtally.queries.sessions.inputs import (
    CLEANED_SQL,
    read_cleaned_hits,
    read_raw_hits,
)
from webtally.runtime import create_scratch_folder
from webtally.schemas import VISIT_KEY
from webtally.streaming.replay import replay
from webtally.streaming.sessions import LongStayVisitors

KNOWN_VALUES_SQL = f"""(
SELECT fullVisitorId, visitId, time, channelGrouping,
    nullif(timeOnSite, 0) AS t, nullif(pageviews, 0) AS v, nullif(sessionQualityDim, 0) AS q
FROM {CLEANED_SQL})"""


def nonzero_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the means of non-zero engagement values, used for imputation and as baselines."""
    return engagement.compute_known_means(read_cleaned_hits(spark, data_dir))


NONZERO_MEANS_SQL = f"SELECT avg(t) AS mean_time, avg(v) AS mean_views, avg(q) AS mean_quality FROM {KNOWN_VALUES_SQL}"


def impute_nonzero_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return engagement metrics per hit, imputing missing values with the mean of the non-zero values."""
    hits = read_cleaned_hits(spark, data_dir).select(
        *VISIT_KEY, "time", *engagement.MEASURES.values()
    )
    return engagement.impute_means(hits)


IMPUTE_NONZERO_MEANS_SQL = f"""
SELECT fullVisitorId, visitId, time, coalesce(t, avg(t) OVER ()) AS timeOnSite,
    coalesce(v, avg(v) OVER ()) AS pageviews, coalesce(q, avg(q) OVER ()) AS sessionQualityDim
FROM {KNOWN_VALUES_SQL}
"""


def visitor_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each visitor's average engagement alongside the overall means."""
    return engagement.build_visitor_profiles(
        engagement.aggregate_engagement(read_cleaned_hits(spark, data_dir))
    )


VISITOR_AVERAGES_SQL = f"""
SELECT *, sum(avg_time * row_count) OVER () / sum(row_count) OVER () AS mean_time,
    sum(avg_views * row_count) OVER () / sum(row_count) OVER () AS mean_views
FROM (
    SELECT fullVisitorId, count(*) AS row_count, avg(timeOnSite) AS avg_time, avg(pageviews) AS avg_views,
        avg(sessionQualityDim) AS avg_quality
    FROM ({IMPUTE_NONZERO_MEANS_SQL}) GROUP BY ALL)
"""


def long_stay_few_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return visitors with above-average time on site and below-average page views, longest stay first."""
    return engagement.long_stay_visitors(
        engagement.aggregate_engagement(read_cleaned_hits(spark, data_dir))
    )


LONG_STAY_FEW_PAGES_SQL = f"""
SELECT p.fullVisitorId, avg_time, avg_views, avg_quality
FROM ({VISITOR_AVERAGES_SQL}) AS p JOIN (
    SELECT fullVisitorId FROM {KNOWN_VALUES_SQL} GROUP BY fullVisitorId
    QUALIFY sum(t) * sum(count(t)) OVER () > sum(sum(t)) OVER () * count(t)
        AND sum(v) * sum(count(v)) OVER () < sum(sum(v)) OVER () * count(v)
) AS found ON p.fullVisitorId IS NOT DISTINCT FROM found.fullVisitorId
"""


def stream_long_stay_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track long-stay visitors with few page views over the hit stream, re-evaluating as the means change."""
    job = LongStayVisitors(spark, create_scratch_folder(spark, "long-stay"))
    return replay(job, read_raw_hits(spark, data_dir).select(*job.columns))


STREAM_LONG_STAY_VISITORS_SQL = LONG_STAY_FEW_PAGES_SQL


def long_stay_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each channel's share of long-stay visitors with few page views, using per-channel means."""
    return engagement.long_stay_share_by_channel(read_cleaned_hits(spark, data_dir))


LONG_STAY_BY_CHANNEL_SQL = f"""
SELECT channelGrouping, sum(st) / nullif(sum(nt), 0) AS mean_time, sum(sv) / nullif(sum(nv), 0) AS mean_views,
    count(*) AS visitors, count(*) FILTER (found) AS long_stay_visitors, long_stay_visitors / visitors AS share
FROM (
    SELECT *, st * sum(nt) OVER c > sum(st) OVER c * nt AND sv * sum(nv) OVER c < sum(sv) OVER c * nv AS found
    FROM (
        SELECT channelGrouping, fullVisitorId, sum(t) AS st, count(t) AS nt, sum(v) AS sv, count(v) AS nv
        FROM {KNOWN_VALUES_SQL} WHERE fullVisitorId IS NOT NULL GROUP BY ALL)
    WINDOW c AS (PARTITION BY channelGrouping))
GROUP BY channelGrouping
"""


def approx_distinct_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct visitors per channel, by month and overall, from stored daily sketches."""
    table = VisitorSketches(spark, create_scratch_folder(spark, "visitor-sketches"))
    table.write_days(read_raw_hits(spark, data_dir))
    return table.read()


def approx_engagement_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate engagement medians and upper percentiles per channel, which are robust to outliers."""
    return sketches.estimate_engagement_quantiles(read_cleaned_hits(spark, data_dir))


def approx_frequent_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find keywords that account for at least 0.5% of all searches, with estimated counts."""
    return sketches.find_frequent_keywords(read_raw_hits(spark, data_dir))
