"""Jobs that label sentences and store the labels."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import xxhash64

from webtally.operators.groups import lookup
from webtally.operators.labels import label_sentences, label_unanswered
from webtally.operators.waves import in_waves
from webtally.runtime import Workspace
from webtally.sources.folds import keep_latest_row
from webtally.sources.scoring import ScoringService, call_with_concurrency_limit
from webtally.sources.tables import MergedTable, Table

Sentences = DataFrame | Sequence[str | None]

MAX_CONCURRENT_CALLS = 8


def to_sentence_df(spark: SparkSession, sentences: Sentences) -> DataFrame:
    """Convert a list of texts to a DataFrame of 1-based `sentence_id` and `text`; return a DataFrame unchanged."""
    if isinstance(sentences, DataFrame):
        return sentences
    if isinstance(sentences, str):
        raise TypeError("Give a list of sentences, not a single string")
    return spark.createDataFrame(
        list(enumerate(sentences, 1)), "sentence_id bigint, text string"
    )


def run_labelling(
    spark: SparkSession, sentences: Sentences, output_path: str
) -> DataFrame:
    """Label every sentence in Spark, overwrite the table at `output_path` and return its contents."""
    table = Table(spark, output_path)
    table.replace(label_sentences(to_sentence_df(spark, sentences)))
    return table.read()


def run_remote_scoring(
    spark: SparkSession,
    sentences: Sentences,
    service: ScoringService,
    output_path: str,
    max_concurrency: int = MAX_CONCURRENT_CALLS,
    calls_per_slot: int = 5000,
) -> DataFrame:
    """Call the service for each sentence with no stored success or failure, and return results for all inputs.

    Results are keyed by sentence ID and text hash. At most `max_concurrency` calls run at once. Results are
    checkpointed in waves of about `calls_per_slot * max_concurrency` calls, so a restart repeats at most one wave.
    """
    table = Table(
        spark,
        output_path,
        "sentence_id bigint, digest bigint, label int, failed boolean, error string",
    )
    key_cols = ["sentence_id", "digest"]
    inputs = to_sentence_df(spark, sentences).select(
        "sentence_id", "text", xxhash64("text").alias("digest")
    )
    pending = lookup(inputs, table.read(), key_cols, "left_anti").distinct()
    with Workspace(spark, "scoring") as workspace:
        for wave in in_waves(
            pending, key_cols, workspace, calls_per_slot * max_concurrency
        ):
            table.append(
                call_with_concurrency_limit(wave, key_cols, service, max_concurrency)
            )
            table.pack()
    return lookup(table.read(), inputs.select(key_cols), key_cols, "left_semi").drop(
        "digest"
    )


def run_backfill(sentences: DataFrame, calls: DataFrame, output_path: str) -> DataFrame:
    """Label the sentences that the service never answered and upsert them into the table at `output_path`."""
    table = MergedTable(
        sentences.sparkSession, output_path, keep_latest_row(["sentence_id"])
    )
    labels = label_unanswered(sentences, calls)
    table.merge(labels.subtract(table.read()) if table.exists() else labels)
    return table.read()
