"""Store a corpus as a single Huffman-encoded stream of token ids, sorted by ascending document id.

The output directory holds two Parquet tables, so Spark can commit them safely on any file system:

- `code`: the codebook, with each observed `token` and its canonical code length in `bits`. Written last.
- `blocks/shard=N`: ordered, independently decodable blocks of whole documents. `start` and `stop` are the block's
  offsets in the stream, `doc_ids` and `doc_tokens` list its documents, `payload` holds the encoded tokens, and
  `checkpoints` holds the bit offset of every `interval`-th token, where decoding can begin.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id

from webtally.llm.arrays import list_array, lengths_to_offsets, slice_by_size
from webtally.llm.documents import KEY, document_key, map_batches
from webtally.llm.huffman import HuffmanCode, compute_code_lengths
from webtally.llm.shared import BroadcastResource
from webtally.llm.tokens import TOKEN, BroadcastTokenizer
from webtally.runtime import Workspace, shuffle_cleanup, session_settings

_PLAIN_BLOCKS_SCHEMA = "shard int, start long, stop long, doc_ids array<long>, doc_tokens array<long>, planes binary"
_ENCODED_BLOCKS_SCHEMA = (
    "start long, stop long, doc_ids array<long>, doc_tokens array<long>, interval int, checkpoints array<long>,"
    " payload binary, shard int"
)
_CODEBOOK_SCHEMA = "token long, bits int"

# Each row holds an entire block, so Parquet needs more frequent buffer size checks and much smaller read batches.
_WIDE_ROW_WRITE_OPTIONS = {
    "parquet.block.size": str(8 << 20),
    "parquet.page.size.row.check.min": "1",
}
_WIDE_ROW_READ_CONF = {
    "spark.sql.parquet.columnarReaderBatchSize": "8",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "8",
}


@dataclass(frozen=True)
class TokenFiles:
    """Reader and writer for token files under `path`. All `ids` columns hold packed little-endian uint32 values."""

    spark: SparkSession
    path: str

    def write(
        self,
        docs: DataFrame,
        tokenizer_path: str,
        end_id: int,
        max_bits: int = 20,
        block_tokens: int = 1 << 19,
        interval: int = 256,
    ) -> None:
        """Tokenize documents, append `end_id` to each, and write them Huffman-encoded using corpus-wide counts.

        Fails if the directory already contains token files. A null or empty text produces only `end_id`, and a
        document longer than `block_tokens` gets its own block. Rows are not deduplicated: duplicate document ids
        are adjacent and ordered by text hash, and null ids sort last. Empty input produces empty files. Other
        columns are ignored.
        """
        tokenizer = BroadcastTokenizer(self.spark, tokenizer_path, end_id)
        keyed_docs = docs.select("doc_id", col("text").cast("string"), *document_key())
        sorted_docs = (
            keyed_docs.repartitionByRange(*KEY)
            .sortWithinPartitions(*KEY)
            .withColumn("shard", spark_partition_id())
        )
        with Workspace(self.spark, "tokens") as workspace, shuffle_cleanup(self.spark):
            tokenized = map_batches(
                sorted_docs,
                partial(_tokenise, tokenizer, block_tokens),
                _PLAIN_BLOCKS_SCHEMA,
            )
            plain_blocks = workspace.store(
                tokenized, compression="zstd", **_WIDE_ROW_WRITE_OPTIONS
            )
            with session_settings(self.spark, _WIDE_ROW_READ_CONF):
                tokens, counts = _count_tokens(plain_blocks)
                code_lengths = compute_code_lengths(counts, max_bits)
                code = BroadcastResource(self.spark, HuffmanCode, tokens, code_lengths)
                blocks = map_batches(
                    plain_blocks,
                    partial(
                        _encode_blocks,
                        code,
                        _compute_shard_offsets(plain_blocks),
                        interval,
                    ),
                    _ENCODED_BLOCKS_SCHEMA,
                )
                writer = blocks.sortWithinPartitions("shard", "start").write.options(
                    **_WIDE_ROW_WRITE_OPTIONS
                )
                writer.partitionBy("shard").parquet(f"{self.path}/blocks")
        codebook = self.spark.createDataFrame(
            pa.table({"token": tokens, "bits": code_lengths.astype(np.int32)}),
            _CODEBOOK_SCHEMA,
        )
        codebook.coalesce(1).write.parquet(f"{self.path}/code")

    def read(self) -> DataFrame:
        """Return one row per document with its `doc_id`, `start` offset in the stream, `n_tokens` and `ids`."""
        decode = partial(_decode_documents, self._code())
        return map_batches(
            self._blocks(), decode, "doc_id long, start long, n_tokens long, ids binary"
        )

    def read_range(self, start: int, stop: int) -> DataFrame:
        """Return the tokens in `[start, stop)` as rows of `start` and `ids`, decoding from the nearest checkpoints."""
        blocks = self._blocks().filter(
            (col("stop") > start) & (col("start") < stop) & lit(start < stop)
        )
        return map_batches(
            blocks,
            partial(_decode_range, self._code(), start, stop),
            "start long, ids binary",
        )

    def _blocks(self) -> DataFrame:
        return self.spark.read.schema(_ENCODED_BLOCKS_SCHEMA).parquet(
            f"{self.path}/blocks"
        )

    def _code(self) -> BroadcastResource[HuffmanCode]:
        """Load and broadcast the codebook, which has at most one row per vocabulary entry."""
        codebook = (
            self.spark.read.schema(_CODEBOOK_SCHEMA)
            .parquet(f"{self.path}/code")
            .toArrow()
        )
        return BroadcastResource(
            self.spark,
            HuffmanCode,
            codebook["token"].to_numpy(),
            codebook["bits"].to_numpy(),
        )


def _tokenise(
    tokenizer: BroadcastTokenizer, block_tokens: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[dict]:
    """Tokenize a shard into blocks with shard-relative offsets. Ids are split into byte planes to compress better."""
    shard_position = 0
    for batch, ids, lengths in tokenizer.encode(batches):
        offsets = lengths_to_offsets(lengths)
        for doc_slice in slice_by_size(lengths, block_tokens):
            token_ids = ids[offsets[doc_slice.start] : offsets[doc_slice.stop]]
            doc_count = np.array([doc_slice.stop - doc_slice.start])
            yield {
                "shard": batch["shard"][:1],
                "start": [shard_position],
                "stop": [shard_position + len(token_ids)],
                "doc_ids": list_array(doc_count, batch["doc_id"][doc_slice]),
                "doc_tokens": list_array(doc_count, lengths[doc_slice]),
                "planes": [
                    token_ids.view(np.uint8).reshape(-1, TOKEN.itemsize).T.tobytes()
                ],
            }
            shard_position += len(token_ids)


def _merge_byte_planes(planes: pa.BinaryScalar) -> np.ndarray:
    return (
        np.column_stack(
            np.frombuffer(planes.as_buffer(), np.uint8).reshape(TOKEN.itemsize, -1)
        )
        .view(TOKEN)
        .ravel()
    )


def _count_tokens(plain_blocks: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct token ids in ascending order and their counts. The vocabulary size bounds the result."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        totals = np.zeros(0, np.int64)
        for planes in (planes for batch in batches for planes in batch["planes"]):
            previous_totals = totals
            totals = np.bincount(_merge_byte_planes(planes), minlength=len(totals))
            totals[: len(previous_totals)] += previous_totals
        yield {"token": np.flatnonzero(totals), "uses": totals[totals > 0]}

    partial_counts = map_batches(
        plain_blocks.select("planes"), count_partition, "token long, uses long"
    )
    token_counts = (
        partial_counts.groupBy("token")
        .agg(F.sum("uses").alias("uses"))
        .toArrow()
        .sort_by("token")
    )
    return token_counts["token"].to_numpy(), token_counts["uses"].to_numpy()


def _compute_shard_offsets(plain_blocks: DataFrame) -> dict[int, int]:
    """Return each shard's starting token offset in the stream. There is one shard per shuffle partition."""
    shard_sizes = dict(
        sorted(plain_blocks.groupBy("shard").agg(F.max("stop")).collect())
    )
    return dict(zip(shard_sizes, accumulate(shard_sizes.values(), initial=0)))


def _encode_blocks(
    code: BroadcastResource,
    starts: dict[int, int],
    interval: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[dict]:
    for batch in batches:
        payloads, checkpoints = zip(
            *[
                code.value.encode(_merge_byte_planes(planes), interval)
                for planes in batch["planes"]
            ]
        )
        shard_offsets = np.array(
            [starts[shard] for shard in batch["shard"].to_pylist()]
        )
        yield {
            **{name: batch[name] for name in ("shard", "doc_ids", "doc_tokens")},
            **{
                name: batch[name].to_numpy() + shard_offsets
                for name in ("start", "stop")
            },
            "interval": np.full(len(batch), interval),
            "checkpoints": pa.array(checkpoints),
            "payload": pa.array(payloads),
        }


def _iter_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.StructScalar]:
    return (block for batch in batches for block in batch.to_struct_array())


def _decode_block(
    code: BroadcastResource, block: pa.StructScalar, start: int, stop: int
) -> np.ndarray:
    """Decode the token ids in the block-relative range `[start, stop)`."""
    interval = block["interval"].as_py()
    checkpoints = block["checkpoints"].values.to_numpy()[
        start // interval : -(-stop // interval)
    ]
    ids = code.value.decode(block["payload"].as_py(), checkpoints, interval)
    return ids[start % interval :][: stop - start].astype(TOKEN, copy=False)


def _decode_documents(
    code: BroadcastResource, batches: Iterator[pa.RecordBatch]
) -> Iterator[dict]:
    for block in _iter_blocks(batches):
        lengths = block["doc_tokens"].values.to_numpy()
        offsets = lengths_to_offsets(lengths)
        buffers = [
            None,
            pa.py_buffer(offsets * TOKEN.itemsize),
            pa.py_buffer(_decode_block(code, block, 0, offsets[-1])),
        ]
        yield {
            "doc_id": block["doc_ids"].values,
            "start": block["start"].as_py() + offsets[:-1],
            "n_tokens": lengths,
            "ids": pa.Array.from_buffers(pa.large_binary(), len(lengths), buffers),
        }


def _decode_range(
    code: BroadcastResource, start: int, stop: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[dict]:
    for block in _iter_blocks(batches):
        block_start = block["start"].as_py()
        overlap_start = max(start, block_start)
        overlap_stop = min(stop, block["stop"].as_py())
        yield {
            "start": [overlap_start],
            "ids": [
                _decode_block(
                    code, block, overlap_start - block_start, overlap_stop - block_start
                ).tobytes()
            ],
        }
