"""Read CSV files with headers as raw records, regardless of column layout or file size.

Each reader returns one row per record, plus one header row per file (even if it has no header). The columns are
`file_name`, `is_header`, `record`, `width` (the file's column count) and `places` (the zero-based index of each
requested column, or -1 if missing). Header rows also have `records_read`, the file's data record count.
"""

import codecs
import json
import re
from collections.abc import Callable, Iterator, Sequence
from functools import cache, partial
from itertools import islice
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_position,
    array_prepend,
    coalesce,
    col,
    from_json,
    get,
    greatest,
    lit,
    posexplode_outer,
    replace,
    size,
    substr,
    substring_index,
    transform,
    url_decode,
    when,
    zeroifnull,
)

from webtally.functions.csv_text import (
    QUOTED_CONTENT_PATTERN,
    RECORD_PATTERN,
    split_cells,
    split_records,
)
from webtally.functions.planning import optimization_barrier
from webtally.sources.files import arrow_location

BLOCK_BYTES = 2**20

_CHUNK_SCHEMA = (
    "file_name string, header string, records array<string>, records_read bigint"
)
# In partially read text, a field's opening quote is ambiguous until something follows its candidate closing quote.
_INCOMPLETE_QUOTED_FIELD = rf'(?<![^,\n])"{QUOTED_CONTENT_PATTERN}(?:"\r?)?\Z'
_UNAMBIGUOUS_TEXT = rf'(?:[^"\n]++|(?<![^,\n])"{QUOTED_CONTENT_PATTERN}"(?=,|\r?\n)|(?!{_INCOMPLETE_QUOTED_FIELD})")*+'
_COMPLETE_LINES = re.compile(rf"((?:{_UNAMBIGUOUS_TEXT}\n)*+){_UNAMBIGUOUS_TEXT}")
_RECORD = re.compile(RECORD_PATTERN.replace(r"\z", r"\Z"))
_INSIDE_QUOTES = re.compile(QUOTED_CONTENT_PATTERN)
# Replaces a quote known not to open a quoted field. Safe because decoded text never contains a lone surrogate.
_LITERAL_QUOTE_SENTINEL = "\ud800"

# Yields a file's text in blocks, restarting from the beginning on each call.
BlockReader = Callable[[], Iterator[str]]


def decode_file_name(uri_column: str) -> Column:
    """Extract the percent-decoded file name from a URI column."""
    return url_decode(
        replace(substring_index(uri_column, "/", -1), lit("+"), lit("%2B"))
    ).alias("file_name")


def list_file_uris(spark: SparkSession, folder: str) -> DataFrame:
    """List the `uri` of every file in a folder, using Spark's file index because scans skip empty files."""
    jvm = spark.sparkContext._jvm
    input_files = spark.read.format("binaryFile").load(folder)._jdf.inputFiles()
    encoder = jvm.org.apache.spark.sql.Encoders.STRING()
    uris = spark._jsparkSession.createDataset(
        jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(input_files), encoder
    )
    return DataFrame(uris.toDF(), spark).toDF("uri")


def read_file_records(
    files: DataFrame, columns: Sequence[str], block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Read raw records, opening only the files listed in the `uri` column.

    A single task streams each file in blocks of `block_bytes` and splits it into records, which are rebalanced
    across tasks for the expensive field parsing. The result is independent of block size and partitioning.
    """
    parallelism = files.sparkSession.sparkContext.defaultParallelism
    chunks = (
        files.select("uri")
        .repartition(parallelism)
        .mapInArrow(partial(_read_chunks, block_bytes), _CHUNK_SCHEMA)
    )
    # Only a file's last chunk has the record count, so it emits the header row.
    is_last_chunk = col("records_read").isNotNull()
    records = when(is_last_chunk, array_prepend("records", col("header"))).otherwise(
        col("records")
    )
    return _explode_records(
        chunks.hint("rebalance").withColumn("records", records), columns
    )


def parse_text_records(files: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Split the full file text in each row's `content` into records, preserving the other columns."""
    content = col("content")
    text = when(
        content.startswith("\N{BYTE ORDER MARK}"), substr(content, lit(2))
    ).otherwise(content)
    chunks = files.withColumn(
        "records", optimization_barrier(split_records(text))
    ).drop("content")
    record_count = greatest(size("records") - 1, lit(0)).cast("long")
    return _explode_records(
        chunks.withColumns({"header": get("records", 0), "records_read": record_count}),
        columns,
    )


def stream_records(read_blocks: BlockReader) -> Iterator[list[str]]:
    """Yield the same records as `split_records` in batches, buffering only one block and one record."""
    buffer, in_quoted_field = "", False
    for blocks_read, block in enumerate(read_blocks(), 1):
        buffer += block
        while True:
            match = _COMPLETE_LINES.match(buffer)
            yield _parse_records(match[1])
            buffer = buffer[match.end(1) :]
            quote_index = match.end() - match.end(1)
            in_quoted_field = in_quoted_field and not match.end(1)
            if in_quoted_field or len(buffer) - quote_index <= len(block):
                break
            # A quote has been open for a full block. Look ahead to avoid buffering the whole file if it is unmatched.
            if in_quoted_field := _has_closing_quote(
                buffer[quote_index + 1 :], islice(read_blocks(), blocks_read, None)
            ):
                break
            buffer = (
                buffer[:quote_index]
                + _LITERAL_QUOTE_SENTINEL
                + buffer[quote_index + 1 :]
            )
    yield _parse_records(buffer)


def _parse_records(text: str) -> list[str]:
    return _RECORD.findall(text.replace(_LITERAL_QUOTE_SENTINEL, '"'))


def _has_closing_quote(text: str, remaining_blocks: Iterator[str]) -> bool:
    """Return whether the first unescaped quote in `text` or the remaining blocks ends a field."""
    for block in remaining_blocks:
        text = text[_INSIDE_QUOTES.match(text).end() :]
        if len(text) > 2:
            break
        text += block
    return re.match(rf'{QUOTED_CONTENT_PATTERN}"(?:,|\r?\n|\Z)', text) is not None


def _read_chunks(
    block_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    resolve_location = cache(arrow_location)
    schema = pa.schema(
        {
            "file_name": pa.string(),
            "header": pa.string(),
            "records": pa.list_(pa.string()),
            "records_read": pa.int64(),
        }
    )

    def read_blocks(folder: str, name: str) -> Iterator[str]:
        filesystem, root = resolve_location(folder)
        with filesystem.open_input_stream(f"{root}/{name}") as file:
            yield from codecs.iterdecode(
                iter(partial(file.read, block_bytes), b""), "utf-8-sig", "replace"
            )

    def read_file_chunks(uri: str) -> Iterator[dict]:
        folder, _, name = uri.rpartition("/")
        chunk = {"file_name": unquote(name), "header": None, "records": []}
        record_count = 0
        for records in filter(
            None, stream_records(partial(read_blocks, folder, unquote(name)))
        ):
            if chunk["header"] is None:
                chunk["header"] = records.pop(0)
            if chunk["records"]:
                yield chunk
            chunk = chunk | {"records": records}
            record_count = record_count + len(records)
        yield chunk | {"records_read": record_count}

    buffer, buffer_size = [], 0
    for chunk in (
        chunk
        for batch in batches
        for uri in batch["uri"].to_pylist()
        for chunk in read_file_chunks(uri)
    ):
        buffer.append(chunk)
        buffer_size += len(chunk["header"] or " ") + sum(map(len, chunk["records"]))
        if buffer_size >= BLOCK_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, buffer_size = [], 0
    yield pa.RecordBatch.from_pylist(buffer, schema)


def _explode_records(chunks: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Explode the `records` arrays. Where `records_read` is set, the first element is the file's `header`."""
    requested_columns = from_json(lit(json.dumps(columns)), "array<string>")
    column_indexes = transform(
        requested_columns, lambda name: array_position("names", name).cast("int") - 1
    )
    is_header = col("records_read").isNotNull() & (zeroifnull("at") == 0)
    return (
        chunks.withColumn(
            "names", optimization_barrier(coalesce(split_cells(col("header")), array()))
        )
        .withColumn("width", size("names"))
        .withColumn("places", optimization_barrier(column_indexes))
        .select("*", posexplode_outer("records").alias("at", "record"))
        .withColumns(
            {
                "is_header": is_header,
                "records_read": when(is_header, col("records_read")),
            }
        )
        .drop("header", "names", "records", "at")
    )
