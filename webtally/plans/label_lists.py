"""Score sentence lists incrementally, caching labels so that labelled texts are never resent to the service."""

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    count,
    expr,
    isnotnull,
    lit,
    sha2,
    unhex,
    when,
    xxhash64,
)

from webtally.operators.groups import apply_bloom_filter, lookup
from webtally.operators.labels import deduplicate_sentences
from webtally.operators.waves import in_waves
from webtally.plans.labelling import Sentences, to_sentence_df
from webtally.runtime import Workspace
from webtally.sources.scoring import ScoringService, call_with_concurrency_limit
from webtally.sources.tables import Table


class LabelStore:
    """Storage for service `replies` (one per call, keyed by the text's SHA-256 digest) and completed `lists`."""

    def __init__(self, spark: SparkSession, path: str):
        result_schema = "list_id string, sentence_id bigint, label int, error string"
        self.spark = spark
        self.replies = Table(
            spark, f"{path}/replies", f"digest binary, {result_schema}"
        )
        self.lists = Table(
            spark, f"{path}/lists", f"name string, {result_schema}, sent boolean"
        )

    def answers(self, texts: DataFrame, list_id: str) -> DataFrame:
        """Return, per `digest`, any list's `label` or else this list's `error`, and the sentence ID this list sent.

        A Bloom filter on the digests of `texts` avoids shuffling the whole store, but admits a few false positives.
        """
        is_current_list = col("list_id") == list_id
        replies = apply_bloom_filter(
            self.replies.read().filter(is_current_list | isnotnull("label")),
            texts,
            "digest",
        )
        return replies.groupBy("digest").agg(
            F.max("label").alias("label"),
            when(count("label") == 0, F.max("error")).alias("error"),
            F.min(when(is_current_list, col("sentence_id"))).alias("sent_id"),
        )

    def results(self, list_id: str) -> DataFrame:
        """Return a list's stored results, which are empty until the list is complete."""
        return (
            self.lists.read().filter(col("list_id") == list_id).drop("name", "list_id")
        )


def score_list(
    sentences: Sentences,
    service: ScoringService,
    store: LabelStore,
    name: str = "",
    max_concurrency: int = 1,
    calls_per_slot: int = 5000,
    stop_after: int | None = None,
) -> DataFrame:
    """Score each distinct text with no cached label once, and return `sentence_id`, `label`, `error` and `sent`.

    Texts are matched exactly, and null texts get no label. `sent` flags the lowest ID of each text this list sent.
    Failed texts are retried only by a later list. At most `max_concurrency` calls run at once across the job. Replies
    are checkpointed in waves of about `calls_per_slot * max_concurrency` calls; `stop_after` limits the wave count.

    A list is identified by its sentences and its `name`, which defaults to its index among the completed lists.
    Repeating an interrupted call therefore resumes it, and a completed named list is simply read back.
    """
    name = name or str(store.lists.writes())
    deduplicated = deduplicate_sentences(to_sentence_df(store.spark, sentences))
    with Workspace(store.spark, "list") as workspace:
        inputs = workspace.store(
            deduplicated.withColumn("digest", unhex(sha2("text", 256)))
        )
        list_id = f"{name}:{inputs.agg(bit_xor(xxhash64('sentence_id', 'digest'))).first()[0]}"
        texts = (
            inputs.dropna(subset="text")
            .groupBy("digest", "text")
            .agg(F.min("sentence_id").alias("sentence_id"))
        )
        pending = texts.join(store.answers(inputs, list_id), "digest", "left_anti")
        for wave_index, wave in enumerate(
            in_waves(pending, ["digest"], workspace, calls_per_slot * max_concurrency)
        ):
            if wave_index == stop_after:
                return store.results(list_id)
            replies = call_with_concurrency_limit(
                wave, ["digest"], service, max_concurrency
            )
            store.replies.append(replies.withColumn("list_id", lit(list_id)))
            store.replies.pack()
        labelled = lookup(
            inputs.drop("text"), store.answers(inputs, list_id), ["digest"]
        )
        metadata = {
            "name": lit(name),
            "list_id": lit(list_id),
            "sent": expr("(sentence_id = sent_id) IS TRUE"),
        }
        store.lists.append(labelled.withColumns(metadata), list_id)
    store.lists.pack()
    return store.results(list_id)


def iter_daily_lists(
    sentences: DataFrame, workspace: Workspace
) -> Iterator[tuple[str, DataFrame]]:
    """Yield each `submitted_at` date and its sentences in order, sorting once so that reads can skip other days."""
    dated = sentences.select(
        "sentence_id", "text", col("submitted_at").cast("date").alias("day")
    )
    stored = workspace.store(dated.orderBy("day", "sentence_id"))
    for (day,) in (
        stored.select("day")
        .distinct()
        .orderBy("day")
        .select(col("day").cast("string"))
        .collect()
    ):
        yield day, stored.filter(col("day") == lit(day).cast("date")).drop("day")
