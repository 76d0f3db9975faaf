"""Fetch labels from a remote scoring service, isolating failures to individual rows."""

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from itertools import chain
from urllib.parse import urlencode

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, concat, isnull, lit, when

from webtally.functions.responses import is_success
from webtally.sources.http import HttpSession, Response, Transport, attempt

# Scores one text and returns the service's response. It runs on the executors, so it must be picklable.
ScoringService = Callable[[str], Response]

_JSON_INTEGER = r"\A[ \t\r\n]*-?(?:0|[1-9][0-9]*)[ \t\r\n]*\z"


@dataclass(frozen=True)
class HttpScorer:
    """Scoring client that sends a POST request with the input in the `text` query parameter."""

    url: str
    transport: Transport = field(default_factory=HttpSession)
    timeout_seconds: float = 5

    def __call__(self, text: str) -> Response:
        separator = "&" if "?" in self.url else "?"
        return self.transport(
            "POST",
            self.url + separator + urlencode({"text": text}),
            self.timeout_seconds,
        )


def call_service(
    df: DataFrame, service: ScoringService, threads_per_task: int = 4
) -> DataFrame:
    """Score each row, replacing `text` with `label`, `failed` and `error` columns. Failed calls are not retried.

    Every evaluation of the result calls the service again, so materialize it before use.
    """

    def score_sequentially(texts: list[str | None]) -> list[dict]:
        return [
            {"error": "No text to score"} if text is None else attempt(service, text)
            for text in texts
        ]

    def score_batch(batch: pa.Array) -> pa.Array:
        texts = batch.to_pylist()
        chunk_size = len(batch) // threads_per_task + 1
        with ThreadPoolExecutor(threads_per_task) as pool:
            responses = pool.map(
                score_sequentially,
                [texts[i : i + chunk_size] for i in range(0, len(texts), chunk_size)],
            )
        response_type = pa.struct(
            {"status": pa.int32(), "body": pa.string(), "error": pa.string()}
        )
        return pa.array(chain.from_iterable(responses), response_type)

    score_udf = arrow_udf(
        score_batch, "struct<status: int, body: string, error: string>"
    ).asNondeterministic()
    label = when(
        is_success() & col("body").rlike(_JSON_INTEGER), col("body").try_cast("int")
    )
    response_error = when(is_success(), "The reply is not a JSON integer").otherwise(
        concat(lit("HTTP "), "status")
    )
    other_columns = [name for name in df.columns if name != "text"]
    return (
        df.select(*other_columns, score_udf("text").alias("reply"))
        .select(*other_columns, "reply.*")
        .withColumn("label", label)
        .withColumn("failed", isnull("label"))
        .select(
            *other_columns,
            "label",
            "failed",
            when(col("failed"), coalesce("error", response_error)).alias("error")
        )
    )


def call_with_concurrency_limit(
    df: DataFrame, keys: Sequence[str], service: ScoringService, max_concurrency: int
) -> DataFrame:
    """Repartition by `keys` and run `call_service` with at most `max_concurrency` calls in flight across all tasks."""
    num_partitions = min(
        max_concurrency, df.sparkSession.sparkContext.defaultParallelism
    )
    return call_service(
        df.repartition(num_partitions, *keys),
        service,
        max_concurrency // num_partitions,
    )
