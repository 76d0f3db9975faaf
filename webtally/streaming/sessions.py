"""Streaming session tables. Jobs over hits keep running totals in the state store and never reread a batch."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from webtally.operators.sessions.cleaning import (
    apply_rules,
    fill_zeros,
    passes_price_filter,
    normalise_spellings,
)
from webtally.operators.sessions.engagement import (
    MEASURES,
    aggregate_engagement,
    long_stay_visitors,
)
from webtally.operators.sessions.products import (
    AMOUNT_COLUMNS,
    has_high_refunds,
    product_totals,
    with_net_revenue,
)
from webtally.operators.sessions.revenue import (
    REVENUE,
    sum_revenue_by_channel,
    rank_top_country_channels,
)
from webtally.runtime import Workspace
from webtally.schemas import CHANNEL, PRODUCT, REQUIRED_COLUMNS, VISITOR
from webtally.sources.csv_files import list_file_uris, decode_file_name
from webtally.sources.exports import ExportStore
from webtally.sources.folds import keep_latest_row
from webtally.streaming.job import StreamingJob, TableJob


def _cleaned(records: DataFrame) -> DataFrame:
    """Apply the cleaning rules. Zero-priced rows are flagged, not dropped, so that every record is accounted for."""
    kind = when(passes_price_filter(), col("kind")).otherwise("zero_priced")
    return normalise_spellings(fill_zeros(records)).withColumn("kind", kind)


class CleanExports(StreamingJob):
    """Ingests and cleans session CSV files from `inbox`. Files must be fully written before being moved there."""

    def __init__(self, spark: SparkSession, folder: str, inbox: str):
        super().__init__(spark, folder)
        self.inbox = inbox
        self.store = ExportStore(spark, f"{folder}/table", prepare=_cleaned)

    def transform(self) -> DataFrame:
        """Stream the URIs of new files. The store reads their contents, so that large files are split across tasks."""
        schema = (
            "path string, modificationTime timestamp, length bigint, content binary"
        )
        # By default, Spark ignores files more than a week older than the newest one.
        new_files = self.spark.readStream.load(
            self.inbox, "binaryFile", schema, maxFileAge="36500d"
        )
        return new_files.selectExpr("_metadata.file_path AS uri")

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Load the batch's files. This is idempotent because the store never loads a file twice."""
        self.store.load_files(batch_df)

    def read(self) -> DataFrame:
        """Return the cleaned rows with their source `file_name`."""
        return self.store.rows()

    def quarantine(self) -> DataFrame:
        """Return rejected files and invalid records. The stream skips empty files, so they are detected here."""
        all_files = list_file_uris(self.spark, self.inbox).select(
            decode_file_name("uri")
        )
        non_empty_files = self.spark.read.load(self.inbox, "binaryFile").select(
            decode_file_name("_metadata.file_path")
        )
        empty_files = all_files.subtract(non_empty_files)
        return self.store.quarantine().union(
            empty_files.selectExpr("file_name", "'missing_columns'", "NULL")
        )


class ChannelLeaderboard(TableJob):
    """Maintains the top five channels in the highest-revenue country."""

    output_mode = "complete"
    columns = (*REQUIRED_COLUMNS, CHANNEL, REVENUE)

    def transform(self, hits: DataFrame) -> DataFrame:
        """Aggregate revenue by country and channel."""
        return sum_revenue_by_channel(apply_rules(hits))

    def apply(self, batch_df: DataFrame, tag: str) -> None:
        """Overwrite the leaderboard with the latest ranking."""
        with Workspace(batch_df.sparkSession, "batch") as workspace:
            ranked_df = rank_top_country_channels(workspace.store(batch_df))
            self.table.replace(
                ranked_df.withColumn(
                    "total_revenue", ranked_df["total_revenue"].cast("double")
                ),
                tag,
            )


class RefundFlags(TableJob):
    """Flags products whose refunds exceed 10% of their revenue."""

    output_mode = "update"
    columns = (*REQUIRED_COLUMNS, *AMOUNT_COLUMNS.values())

    def transform(self, hits: DataFrame) -> DataFrame:
        """Emit updated totals and refund flags for products whose revenue or refunds changed in the batch."""
        totals = product_totals(
            apply_rules(hits).filter("productRevenue <> 0 OR productRefundAmount <> 0")
        )
        return with_net_revenue(totals.withColumn("flagged", has_high_refunds())).drop(
            "row_count", "total_qty"
        )

    def fold(self, changes: DataFrame) -> DataFrame:
        """Keep the latest row per product, dropping products that are not currently flagged."""
        return keep_latest_row([PRODUCT])(changes).filter("flagged")

    def read(self) -> DataFrame:
        """Return the flagged products."""
        return self.table.read().drop("flagged")


class LongStayVisitors(TableJob):
    """Tracks visitors with long visits but few views, relative to the means over all data processed so far."""

    output_mode = "update"
    columns = (*REQUIRED_COLUMNS, VISITOR, *MEASURES.values())

    def transform(self, hits: DataFrame) -> DataFrame:
        """Emit running totals for the batch's visitors. Unlike averages, totals don't depend on the changing means."""
        return aggregate_engagement(apply_rules(hits))

    def fold(self, changes: DataFrame) -> DataFrame:
        """Keep each visitor's latest totals as their profile."""
        return keep_latest_row([VISITOR])(changes)

    def read(self) -> DataFrame:
        """Return the long-stay visitors, computed from all stored profiles."""
        return long_stay_visitors(self.table.read())
