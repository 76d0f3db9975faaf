"""Build the channel, visitor and product session reports from a folder of delivered CSV files."""

from pyspark.sql import DataFrame, SparkSession

from webtally.functions.numbers import format_thousands
from webtally.operators.sessions.cleaning import (
    DEFAULT_CLEANING_RULES,
    CleaningRules,
    clean_hits,
)
from webtally.operators.sessions.engagement import (
    aggregate_engagement,
    long_stay_visitors,
    longest_stay_first,
)
from webtally.operators.sessions.products import product_totals, get_top_products
from webtally.operators.sessions.revenue import (
    sum_revenue_by_channel,
    rank_top_country_channels,
)
from webtally.runtime import run_concurrently
from webtally.schemas import CHANNEL, PRODUCT, VISITOR
from webtally.sources.exports import ExportStore
from webtally.sources.tables import StorageFormat, Table


class SessionReport:
    """The tables in a session report's output folder."""

    def __init__(self, spark: SparkSession, path: str):
        self.exports = ExportStore(spark, f"{path}/exports")
        self.sessions = Table(spark, f"{path}/sessions")
        self.channels = Table(spark, f"{path}/channels")
        self.visitors = Table(
            spark, f"{path}/visitors", layout=StorageFormat(sort=longest_stay_first)
        )
        self.products = Table(spark, f"{path}/products")

    def summary(self) -> DataFrame:
        """Union the three stored reports into one DataFrame of `report`, `name`, `value` and `note`."""
        channels = self.channels.read().selectExpr(
            "'channels'", CHANNEL, "revenue", "country"
        )
        visitors = self.visitors.read().selectExpr(
            "'visitors'", VISITOR, "avg_time", "string(NULL)"
        )
        products = self.products.read().selectExpr(
            "'products'", PRODUCT, "net_revenue", "refund_flag"
        )
        return (
            channels.union(visitors)
            .union(products)
            .toDF("report", "name", "value", "note")
        )


def run_session_report(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    rules: CleaningRules = DEFAULT_CLEANING_RULES,
) -> SessionReport:
    """Ingest new files from `input_path`, clean all ingested rows and build the three reports.

    Every output is fully overwritten, so rerunning after an interruption gives the same result as a single run.
    """
    report = SessionReport(spark, output_path)
    report.exports.load(input_path)
    report.sessions.replace(clean_hits(report.exports.rows().drop("file_name"), rules))
    sessions = report.sessions.read()

    channels = rank_top_country_channels(
        sum_revenue_by_channel(sessions)
    ).withColumnRenamed("total_revenue", "revenue")
    run_concurrently(
        spark,
        lambda: report.channels.replace(
            channels.withColumn("total_revenue", format_thousands("revenue"))
        ),
        lambda: report.visitors.replace(
            long_stay_visitors(aggregate_engagement(sessions))
        ),
        lambda: report.products.replace(get_top_products(product_totals(sessions))),
    )
    return report
