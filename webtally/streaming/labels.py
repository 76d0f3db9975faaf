"""Streaming jobs that label submitted sentences and track those the service has not answered in time."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or

from webtally.functions.responses import is_success
from webtally.operators.labels import compute_text_label, join_calls_within_window
from webtally.streaming.job import TableJob
from webtally.streaming.redelivery import deduplicate_by_key


class LabelledSentences(TableJob):
    """Appends one label per sentence, ignoring duplicate deliveries."""

    def transform(self, sentences: DataFrame) -> DataFrame:
        """Label and deduplicate sentences, hashing the text before the shuffle."""
        return deduplicate_by_key(
            sentences.select("sentence_id", "submitted_at", compute_text_label()),
            "sentence_id",
        )

    def apply(self, batch_df: DataFrame, tag: str) -> None:
        """Append the batch. Rows are immutable, so the table only needs periodic compaction of small commits."""
        self.table.append(batch_df, tag)
        self.table.pack()


class UnansweredSentences(TableJob):
    """Tracks sentences with no successful call in the ten minutes after submission.

    A sentence is reported from its arrival until such a call arrives, so the inputs can arrive in either order.
    """

    def transform(self, sentences: DataFrame, calls: DataFrame) -> DataFrame:
        """Emit a row per incoming sentence, and one per in-window call once both sides of the join have arrived."""
        sentences = sentences.select("sentence_id", "submitted_at")
        calls = calls.select(
            "call_id", "sentence_id", "called_at", is_success().alias("answered")
        )
        matches = join_calls_within_window(
            deduplicate_by_key(sentences, "sentence_id"),
            deduplicate_by_key(calls, "call_id"),
        )
        outcomes = matches.selectExpr(
            "sentence_id",
            "submitted_at",
            "if(answered, 0L, 1L) AS failed_calls",
            "answered",
        )
        return outcomes.unionByName(
            sentences.selectExpr("*", "0L AS failed_calls", "false AS answered")
        )

    def apply(self, batch_df: DataFrame, tag: str) -> None:
        """Aggregate the batch by sentence and merge it into the table."""
        self.table.merge(self.fold(batch_df), tag)

    def fold(self, changes: DataFrame) -> DataFrame:
        """Sum each sentence's failed calls and mark it as answered if any call succeeded."""
        return changes.groupBy("sentence_id", "submitted_at").agg(
            F.sum("failed_calls").alias("failed_calls"),
            bool_or("answered").alias("answered"),
        )

    def read(self) -> DataFrame:
        """Return the sentences that still have no successful call within the window."""
        return self.table.read().filter("NOT answered").drop("answered")
