"""Visit queries: rollups, checkout funnel, cohort retention and channel attribution."""

from pyspark.sql import DataFrame, SparkSession

from webtally.operators.sessions import attribution, visits
from webtally.plans.session_tables import store_visits
from webtally.queries.sessions.inputs import DAY_SQL, VISITS_SQL, read_raw_hits
from webtally.runtime import create_scratch_folder


def visit_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate hits to one row per visit, write the table and read it back."""
    return store_visits(
        read_raw_hits(spark, data_dir), create_scratch_folder(spark, "visits")
    )


VISIT_ROLLUP_SQL = f"SELECT * FROM {VISITS_SQL}"


def checkout_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count visits per channel reaching each funnel stage in order: product view, cart, checkout, purchase."""
    return visits.compute_funnel(read_raw_hits(spark, data_dir))


CHECKOUT_FUNNEL_SQL = f"""
WITH RECURSIVE reached AS (
    SELECT fullVisitorId, visitId, time, 1 AS stage FROM session_hits
    WHERE eCommerceAction_type = '2' AND time IS NOT NULL
    UNION
    SELECT fullVisitorId, visitId, h.time, stage + 1 FROM reached JOIN session_hits AS h USING (fullVisitorId, visitId)
    WHERE h.eCommerceAction_type = ['3', '5', '6'][stage] AND h.time >= reached.time)
SELECT channelGrouping, count(*) AS visits, count(*) FILTER (stage >= 1) AS viewed,
    count(*) FILTER (stage >= 2) AS carted, count(*) FILTER (stage >= 3) AS checked_out,
    count(*) FILTER (stage >= 4) AS purchased
FROM {VISITS_SQL} LEFT JOIN (SELECT fullVisitorId, visitId, max(stage) AS stage FROM reached GROUP BY ALL)
    USING (fullVisitorId, visitId)
GROUP BY channelGrouping
"""


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly retention for visitor cohorts, grouped by week of first visit."""
    return visits.compute_weekly_retention(read_raw_hits(spark, data_dir))


COHORT_RETENTION_SQL = f"""
WITH active AS (
    SELECT DISTINCT fullVisitorId, date_trunc('week', {DAY_SQL})::DATE AS monday FROM session_hits
    WHERE fullVisitorId IS NOT NULL AND monday IS NOT NULL),
members AS (
    SELECT fullVisitorId, min(monday) AS cohort_week, count(*) OVER (PARTITION BY min(monday)) AS cohort_size
    FROM active GROUP BY fullVisitorId)
SELECT cohort_week, ((monday - cohort_week) // 7)::INT AS weeks_since, count(*) AS visitors, cohort_size,
    count(*) / cohort_size AS retention
FROM active JOIN members USING (fullVisitorId) GROUP BY cohort_week, monday, cohort_size
"""


def channel_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute purchase revenue to channels using first-touch, last-touch and linear models."""
    return attribution.compute_touch_attribution(
        visits.summarise_visits(read_raw_hits(spark, data_dir))
    )


CHANNEL_ATTRIBUTION_SQL = f"""
WITH cut AS (
    SELECT *, min(if(revenue > 0, visitId, NULL)) OVER (PARTITION BY fullVisitorId ORDER BY visitId DESC) AS closing
    FROM {VISITS_SQL}),
valued AS (
    SELECT *, if(closing IS NULL, 0, max(revenue) OVER journey)::DOUBLE AS worth,
        min(visitId) OVER journey AS opening, count(*) OVER journey AS touches
    FROM cut WINDOW journey AS (PARTITION BY fullVisitorId, closing))
SELECT channelGrouping, sum(if(visitId = opening, worth, 0)) AS first_touch,
    sum(if(visitId = closing, worth, 0)) AS last_touch, sum(worth / touches) AS linear
FROM valued GROUP BY channelGrouping
"""


def channel_removal_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each channel's removal effect (share of purchases lost without it) from channel transitions."""
    return attribution.removal_effects(
        visits.summarise_visits(read_raw_hits(spark, data_dir))
    )
