"""Helpers for building document keys, applying vectorized functions to text, and joining results to documents."""

import uuid
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    lit,
    octet_length,
    struct,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

from webtally.functions.planning import optimization_barrier
from webtally.llm.texts import CHUNK_BYTES, Texts, iter_chunk_slices

# The composite key that identifies a document in intermediate tables. It also defines the document sort order.
KEY = ("id", "variant")

_NULL_ID = 2**63 - 1
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def document_key() -> list[Column]:
    """Derive the `KEY` columns from `doc_id` and `text` only, so they are deterministic across retries."""
    doc_id = F.col("doc_id")
    return [
        coalesce(doc_id.cast("long"), lit(_NULL_ID)).alias("id"),
        xxhash64(coalesce("text", lit("")), doc_id.isNull()).alias("variant"),
    ]


def count_text_bytes(docs: DataFrame) -> int:
    """Return the total size of the `text` column in UTF-8 bytes."""
    return docs.agg(zeroifnull(F.sum(octet_length("text")))).first()[0]


def map_texts(
    func: Callable[..., pa.Array], return_type: str, *extra_cols: Column
) -> Column:
    """Apply `func(texts, *extra_cols)` to the `text` column in bounded chunks. It must return one value per text."""
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def apply_in_chunks(*columns: pa.Array) -> pa.Array:
        text, *extras = columns
        results = [
            func(Texts.of(text[chunk]), *(col[chunk] for col in extras))
            for chunk in iter_chunk_slices(text)
        ]
        return pa.concat_arrays(
            [pa.array([], arrow_type), *(result.cast(arrow_type) for result in results)]
        )

    _set_default_batch_size(SparkSession.active())
    return arrow_udf(apply_in_chunks, return_type)(
        F.col("text").cast("string"), *extra_cols
    )


def map_batches(
    df: DataFrame, transform: Callable[[Iterator], Iterable[dict]], schema: str
) -> DataFrame:
    """Run `mapInArrow` with a function that yields dicts of columns, casting each to `schema`."""
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))

    def apply_transform(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in transform(batches):
            yield pa.record_batch(
                {name: columns[name] for name in arrow_schema.names}
            ).cast(arrow_schema)

    _set_default_batch_size(df.sparkSession)
    return df.mapInArrow(apply_transform, schema)


def chunk_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks with at most `max_bytes` of `text`. An oversized row gets its own chunk."""
    return (
        batch[chunk]
        for batch in batches
        for chunk in iter_chunk_slices(batch["text"], max_bytes)
    )


def with_struct_fields(docs: DataFrame, struct_col: Column) -> DataFrame:
    """Evaluate a struct once and add its fields as columns, overwriting columns of the same name."""
    temp_name = _temp_column_name()
    with_struct = docs.select("*", optimization_barrier(struct_col).alias(temp_name))
    fields = with_struct.schema[temp_name].dataType.names
    return with_struct.withColumns(
        {field: F.col(temp_name)[field] for field in fields}
    ).drop(temp_name)


def enrich_documents(
    docs: DataFrame, lookup_df: DataFrame, derive_fields: Callable[[Column], Column]
) -> DataFrame:
    """Left join `lookup_df` on `KEY` and add the struct fields returned by `derive_fields` as columns.

    `lookup_df` must be unique on `KEY`. `derive_fields` receives the matched row as a struct, or null if unmatched.
    """
    temp_name = _temp_column_name()
    lookup_row = F.col(temp_name)
    join_condition = [
        key_col == lookup_row[field] for key_col, field in zip(document_key(), KEY)
    ]
    joined = docs.join(
        lookup_df.select(struct("*").alias(temp_name)), join_condition, "left"
    )
    return with_struct_fields(joined, derive_fields(lookup_row)).drop(temp_name)


def filter_by_annotation(
    docs: DataFrame, annotate: Callable[[DataFrame], DataFrame], condition: Column
) -> DataFrame:
    """Filter rows by a condition on the columns added by `annotate`, preserving the input schema."""
    return (
        annotate(docs.select(struct("*").alias("row"), "doc_id", "text"))
        .where(condition)
        .select("row.*")
    )


def _set_default_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to 4 MB unless already configured, since several copies of each are held in memory.

    Spark reads the setting at execution time, so it must remain set on the session. It doesn't affect results.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, 4 * CHUNK_BYTES)


def _temp_column_name() -> str:
    return f"_{uuid.uuid4().hex}"
