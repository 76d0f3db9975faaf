"""Pack tokenised documents into training sequences using online sum-of-squares bin packing (Csirik et al., 2006).

Documents are hash-partitioned into streams of bounded size, and each stream is packed in a single pass. The result
depends only on the rows, not on their order or partitioning, so task retries are deterministic.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby, islice
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    pmod,
    rpad,
    sort_array,
    struct,
    xxhash64,
)

from webtally.llm.documents import KEY, document_key, map_batches, count_text_bytes
from webtally.llm.tokens import TOKEN, BroadcastTokenizer

_PIECES_SCHEMA = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


class Piece(NamedTuple):
    """A contiguous slice of token `ids` at offset `start` in a document of `doc_tokens` tokens."""

    doc_id: int | None
    doc_tokens: int
    start: int
    ids: np.ndarray

    def cut(self, length: int) -> tuple["Piece", "Piece"]:
        """Split this piece into the first `length` token ids and the remainder."""
        return self._replace(ids=self.ids[:length]), self._replace(
            start=self.start + length, ids=self.ids[length:]
        )


Window = list[Piece]


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    sequence_length: int = 1024,
    stream_bytes: int = 8 << 20,
) -> DataFrame:
    """Tokenise documents, append `end_id` to each, and pack them into sequences of at most `sequence_length` tokens.

    Returns one row per piece: `doc_id`, `start` and `length` within the document, `doc_tokens`, `sequence_id`, the
    `offset` within that sequence, and the token `ids` as little-endian 32-bit integers. Each stream holds about
    `stream_bytes` of text, and only its last sequence can be short. Sequence ids are unique but not consecutive.

    A null or empty text produces only `end_id`, and a long text spans as many sequences as needed. Every row is
    packed, including duplicates and rows with a null id. Empty input returns an empty result. Other columns are
    ignored, regardless of their names.
    """
    if sequence_length < 1:
        raise ValueError("sequence_length must be at least 1")
    num_streams = 1 + count_text_bytes(docs) // stream_bytes
    keyed_df = docs.select(
        "doc_id", col("text").cast("string"), *document_key()
    ).withColumn("lot", xxhash64(*KEY))
    keyed_df = keyed_df.withColumn("stream", pmod("lot", lit(num_streams)))
    # An explicit partition count stops Spark from coalescing streams, which are expensive to process for their size.
    num_partitions = min(
        num_streams, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    sorted_df = keyed_df.repartitionById(
        num_partitions, col("stream").cast("int")
    ).sortWithinPartitions("stream", "lot", *KEY)
    tokenizer = BroadcastTokenizer(docs.sparkSession, tokenizer_path, end_id)
    return map_batches(
        sorted_df, partial(_pack_streams, tokenizer, sequence_length), _PIECES_SCHEMA
    )


def build_padded_sequences(
    pieces: DataFrame, pad_id: int, sequence_length: int = 1024
) -> DataFrame:
    """Concatenate pieces into training rows of `sequence_id`, padded `ids`, and `piece_lengths` for attention masks."""
    sorted_pieces = sort_array(collect_list(struct("offset", "length", "ids")))
    concatenated = aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids))
    padded = rpad(
        concatenated,
        TOKEN.itemsize * sequence_length,
        lit(np.array(pad_id, TOKEN).tobytes()),
    )
    sequences = pieces.groupBy("sequence_id").agg(sorted_pieces.alias("pieces"))
    return sequences.select(
        "sequence_id", padded.alias("ids"), col("pieces.length").alias("piece_lengths")
    )


class SumOfSquaresPacker:
    """Packs one stream into windows (bins). `counts[level]` is the number of open windows holding `level` tokens."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.counts = np.zeros(capacity + 1, np.int64)
        self._open: dict[int, list[Window]] = {}

    def pack(self, documents: Iterable[Piece]) -> Iterator[Window]:
        """Pack documents into windows, yielding each window as soon as it is full."""
        for piece in documents:
            while len(piece.ids) > self.capacity:
                full_piece, piece = piece.cut(self.capacity)
                yield [full_piece]
            # Copy the slice so that a buffered piece doesn't keep its whole batch's token array in memory.
            yield from self._place(piece._replace(ids=piece.ids.copy()))
        yield from self._close()

    def best_level(self, size: int) -> int:
        """Return the fill level (0 for a new window) that minimises the sum of squared counts; the highest on ties."""
        levels = np.append(
            np.flatnonzero(self.counts[: self.capacity - size + 1])[::-1], 0
        )
        old_level_delta = np.where(levels > 0, 1 - 2 * self.counts[levels], 0)
        new_level_delta = np.where(
            levels + size < self.capacity, 1 + 2 * self.counts[levels + size], 0
        )
        return int(levels[np.argmin(old_level_delta + new_level_delta)])

    def _place(self, piece: Piece) -> Iterator[Window]:
        level = self.best_level(len(piece.ids))
        window = []
        if level:
            self.counts[level] -= 1
            window = self._open[level].pop()
        window.append(piece)
        level += len(piece.ids)
        if level == self.capacity:
            yield window
        else:
            self.counts[level] += 1
            self._open.setdefault(level, []).append(window)

    def _close(self) -> Iterator[Window]:
        """Flush the open windows at the end of the stream, splitting the emptiest ones to fill the fullest."""
        open_windows = [
            (level, window)
            for level in sorted(self._open)
            for window in self._open[level]
        ]
        pending_pieces: Window = []
        while open_windows or pending_pieces:
            level, window = open_windows.pop() if open_windows else (0, [])
            while level < self.capacity and (pending_pieces or open_windows):
                pending_pieces = pending_pieces or open_windows.pop(0)[1]
                piece, remainder = pending_pieces.pop().cut(self.capacity - level)
                window.append(piece)
                level += len(piece.ids)
                if len(remainder.ids):
                    pending_pieces.append(remainder)
            yield window


def _pack_streams(
    tokenizer: BroadcastTokenizer, capacity: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[dict]:
    def iter_documents() -> Iterator[tuple[int, Piece]]:
        for batch, ids, lengths in tokenizer.encode(batches):
            rows = zip(
                batch["stream"].to_pylist(),
                batch["doc_id"].to_pylist(),
                np.split(ids, np.cumsum(lengths)),
            )
            yield from (
                (stream, Piece(doc_id, len(token_ids), 0, token_ids))
                for stream, doc_id, token_ids in rows
            )

    def iter_packed_pieces() -> Iterator[tuple]:
        for stream, stream_docs in groupby(iter_documents(), itemgetter(0)):
            windows = SumOfSquaresPacker(capacity).pack(
                piece for _, piece in stream_docs
            )
            for sequence_id, window in enumerate(windows, stream << 32):
                offset = 0
                for doc_id, doc_tokens, start, ids in window:
                    yield doc_id, start, len(
                        ids
                    ), doc_tokens, sequence_id, offset, ids.tobytes()
                    offset += len(ids)

    column_names = [field.split()[0] for field in _PIECES_SCHEMA.split(",")]
    pieces = iter_packed_pieces()
    while rows := list(islice(pieces, 1 + (1 << 20) // capacity)):
        yield dict(zip(column_names, map(pa.array, zip(*rows))))
