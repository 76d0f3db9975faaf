"""Assign class labels to sentences and monitor the remote labelling service."""

from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bool_or,
    col,
    count,
    count_distinct,
    explode,
    expr,
    max_by,
    struct,
)

from webtally.functions.dates import time_slot
from webtally.functions.numbers import ratio
from webtally.functions.responses import is_success
from webtally.functions.text import md5_bucket

NUM_CLASSES = 4


def compute_text_label(text: Column | str = "text") -> Column:
    """Compute the class label as the MD5 digest of the raw text modulo 4. Return null for null text."""
    return md5_bucket(text, NUM_CLASSES).alias("label")


def deduplicate_sentences(sentences: DataFrame) -> DataFrame:
    """Return the distinct `sentence_id` and `text` pairs."""
    return sentences.select("sentence_id", "text").distinct()


def label_sentences(sentences: DataFrame) -> DataFrame:
    """Deduplicate sentences and add their `label`."""
    return deduplicate_sentences(sentences).select("*", compute_text_label())


def compute_daily_label_distribution(sentences: DataFrame) -> DataFrame:
    """Compute the sentence count, distinct text count and share of the daily total for each day and label."""
    text_counts = sentences.groupBy(
        col("submitted_at").cast("date").alias("day"), "text"
    ).agg(count_distinct("sentence_id").alias("sentences"))
    label_counts = text_counts.groupBy("day", compute_text_label()).agg(
        F.sum("sentences").alias("sentence_count"),
        count("text").alias("distinct_texts"),
    )
    daily_total = F.sum("sentence_count").over(Window.partitionBy("day"))
    return label_counts.withColumn("share", ratio("sentence_count", daily_total))


def label_unanswered(sentences: DataFrame, calls: DataFrame) -> DataFrame:
    """Label the sentences that have no successful call, and include their call count and last status."""
    call_history = (
        calls.select("sentence_id", "called_at", "call_id", "status")
        .distinct()
        .groupBy("sentence_id")
        .agg(
            count("*").alias("earlier_calls"),
            max_by("status", struct("called_at", "call_id")).alias("last_status"),
            bool_or(is_success()).alias("answered"),
        )
    )
    # Hashing every text in the scan stage is cheaper than shuffling the texts to find out which need a label.
    labelled = (
        sentences.select("sentence_id", compute_text_label())
        .groupBy("sentence_id")
        .agg(F.max("label").alias("label"))
    )
    unanswered = labelled.join(call_history, "sentence_id", "left").filter(
        "answered IS NOT TRUE"
    )
    return unanswered.fillna({"earlier_calls": 0}).select(
        "sentence_id", "earlier_calls", "last_status", "label"
    )


def join_calls_within_window(
    sentences: DataFrame, calls: DataFrame, minutes: int = 10
) -> DataFrame:
    """Join sentences to calls made within `minutes` after submission. Supports batch and streaming inputs.

    The join key includes the call's time bucket to reduce skew from sentences with many calls.
    """
    sentences = sentences.withColumn(
        "due_at", expr(f"submitted_at + INTERVAL '{minutes}' MINUTE")
    )
    # Buckets are several times wider than the join window, so few sentences span two buckets.
    time_bucket = partial(time_slot, minutes=6 * minutes)
    sentence_buckets = explode(
        array_distinct(array(time_bucket("submitted_at"), time_bucket("due_at")))
    )
    return (
        calls.withColumn("slot", time_bucket("called_at"))
        .join(sentences.withColumn("slot", sentence_buckets), ["sentence_id", "slot"])
        .filter("called_at BETWEEN submitted_at AND due_at")
        .drop("slot", "due_at")
    )
