"""Queries for labelling sentences and monitoring the labelling service."""

from pyspark.sql import DataFrame, SparkSession

from webtally.operators.labels import compute_daily_label_distribution
from webtally.operators.service_load import compute_hourly_load
from webtally.plans.labelling import run_backfill, run_labelling
from webtally.runtime import create_scratch_folder
from webtally.sources.tables import read_table
from webtally.streaming.labels import LabelledSentences, UnansweredSentences
from webtally.streaming.replay import replay

LABELLED_SQL = "(SELECT DISTINCT *, (('0x' || right(md5(text), 8))::BIGINT % 4)::INT AS label FROM sentences)"


def label_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each sentence a label from 0 to 3, write the table and read it back."""
    return run_labelling(
        spark,
        read_table(spark, data_dir, "sentences"),
        create_scratch_folder(spark, "labels"),
    )


LABEL_TEXTS_SQL = f"SELECT sentence_id, text, label FROM {LABELLED_SQL}"


def label_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily label distribution, with distinct text counts to show skew from duplicates."""
    return compute_daily_label_distribution(read_table(spark, data_dir, "sentences"))


LABEL_DISTRIBUTION_SQL = f"""
SELECT submitted_at::DATE AS day, label, count(*) AS sentence_count, count(DISTINCT text) AS distinct_texts,
    count(*) / sum(count(*)) OVER (PARTITION BY day) AS share
FROM {LABELLED_SQL} GROUP BY day, label
"""


def backfill_failed_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill labels after an outage, only for sentences with no successful service call."""
    sentences = read_table(spark, data_dir, "sentences")
    calls = read_table(spark, data_dir, "service_calls")
    return run_backfill(sentences, calls, create_scratch_folder(spark, "backfill"))


BACKFILL_FAILED_LABELS_SQL = f"""
SELECT sentence_id, count(DISTINCT call_id) AS earlier_calls, last(status ORDER BY called_at, call_id) AS last_status,
    label
FROM {LABELLED_SQL} LEFT JOIN service_calls USING (sentence_id)
GROUP BY sentence_id, label HAVING count(*) FILTER (status BETWEEN 200 AND 299) = 0
"""


def stream_label_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label a stream of sentences, writing each exactly once despite redelivery."""
    job = LabelledSentences(spark, create_scratch_folder(spark, "label-stream"))
    return replay(job, read_table(spark, data_dir, "sentences"))


STREAM_LABEL_TEXTS_SQL = f"SELECT sentence_id, submitted_at, label FROM {LABELLED_SQL}"


def stream_unanswered_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the sentence and service call streams to find sentences not labelled within ten minutes."""
    sentences = read_table(spark, data_dir, "sentences").drop("text")
    job = UnansweredSentences(spark, create_scratch_folder(spark, "unanswered"))
    return replay(job, sentences, read_table(spark, data_dir, "service_calls"))


STREAM_UNANSWERED_SENTENCES_SQL = """
SELECT s.sentence_id, submitted_at, count(DISTINCT call_id) AS failed_calls
FROM sentences AS s LEFT JOIN service_calls AS c
    ON s.sentence_id = c.sentence_id AND called_at BETWEEN submitted_at AND submitted_at + INTERVAL 10 MINUTES
GROUP BY ALL HAVING count(*) FILTER (status BETWEEN 200 AND 299) = 0
"""


def scoring_service_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly call counts and peak concurrency to compare with the scoring service's limit."""
    return compute_hourly_load(read_table(spark, data_dir, "service_calls"))


SCORING_SERVICE_LOAD_SQL = """
WITH spans AS (
    SELECT DISTINCT call_id, status, called_at, called_at + to_milliseconds(elapsed_ms) AS ended_at,
        date_trunc('hour', called_at) AS hour_start
    FROM service_calls),
starts AS (
    SELECT *, coalesce(ended_at > called_at, false)::INT AS itself,
        (SELECT count(*) FROM spans AS o
            WHERE o.call_id <> s.call_id AND o.called_at <= s.called_at AND s.called_at < o.ended_at) AS met,
        (SELECT count(*) FROM spans AS o WHERE o.called_at <= s.hour_start AND s.hour_start < o.ended_at) AS carried
    FROM spans AS s)
SELECT hour_start, count(*) AS calls, count(*) FILTER ((status BETWEEN 200 AND 299) IS NOT TRUE) AS failed_calls,
    count(*) FILTER (met > 0) AS overlapping_calls, max(greatest(met + itself, carried)) AS peak_in_flight
FROM starts GROUP BY hour_start
"""
