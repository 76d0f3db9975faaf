"""Detect and remove benchmark passages in training documents.

The word windows of the benchmark items are broadcast as a hash set. Every document window is looked up map-side,
with no shuffle, and each hit is verified against the actual words to rule out hash collisions.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, octet_length, pmod, xxhash64, zeroifnull

from webtally.llm.arrays import (
    HashIndex,
    distinct,
    lengths_to_row_indices,
    concat_ranges,
    run_start_mask,
    struct_array,
)
from webtally.llm.documents import (
    chunk_batches,
    map_batches,
    map_texts,
    filter_by_annotation,
    with_struct_fields,
)
from webtally.llm.shared import BroadcastResource
from webtally.llm.spans import (
    SPANS_TYPE,
    total_span_lengths,
    merge_spans,
    spans_by_row,
    spans_column,
)
from webtally.llm.texts import ALPHANUMERIC, Texts, Words, string_array
from webtally.runtime import Workspace, materialize

_WINDOWS_SCHEMA = "hash long, n_words int, words binary, item_id string"
_HITS_TYPE = (
    f"struct<n_words long, n_hit long, hit_spans {SPANS_TYPE}, item_ids array<string>>"
)
_SEPARATORS_TO_SPACES = bytes(
    value if ALPHANUMERIC[value] else ord(" ") for value in range(256)
)
_ENTRY_OVERHEAD_BYTES = 40


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    min_percent: int = 5,
    broadcast_bytes: int = 64 << 20,
) -> DataFrame:
    """Annotate each document with the word spans that match a window of a benchmark item (`item_id`, `text`).

    Words are runs of letters, digits and non-ASCII characters, with ASCII letters lowercased. A window is `window`
    consecutive words of an item, or the whole item if shorter. Adds `n_words`, `n_hit`, merged `hit_spans` (`start`
    and `stop` word offsets), `item_ids` (sorted strings), and `contaminated` (at least `min_percent` of words match).

    Text that is null or has no words never matches, in either input. Long texts are scanned in full. Rows are
    evaluated independently, regardless of id. Items with the same id count as one item, and items with a null id can
    match but are omitted from `item_ids`. Empty input produces empty output. Other columns pass through, but are
    overwritten by output columns of the same name.

    A hash set larger than `broadcast_bytes` is split into shards of about that size, with one corpus scan per shard.
    """
    is_contaminated = (col("n_hit") > 0) & (
        100 * col("n_hit") >= min_percent * col("n_words")
    )
    return _scan(docs, benchmark, window, broadcast_bytes).withColumn(
        "contaminated", is_contaminated
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, **options: int
) -> DataFrame:
    """Drop the documents flagged by `find_contamination` and return the rest unchanged."""
    return filter_by_annotation(
        docs,
        lambda df: find_contamination(df, benchmark, **options),
        ~col("contaminated"),
    )


def remove_hit_spans(annotated_docs: DataFrame) -> DataFrame:
    """Add `kept_text`, the original text with matched words removed, to the output of `find_contamination`."""

    def remove_spans(texts: Texts, spans: pa.ListArray) -> pa.Array:
        words = texts.words(ALPHANUMERIC)
        return string_array(
            [
                words.without(i, *text_spans)
                for i, text_spans in enumerate(spans_by_row(spans))
            ]
        )

    return annotated_docs.withColumn(
        "kept_text", map_texts(remove_spans, "string", col("hit_spans"))
    )


def _scan(
    docs: DataFrame, benchmark: DataFrame, window: int, broadcast_bytes: int
) -> DataFrame:
    prior_hit_cols = []
    for shard in _broadcast_windows(benchmark, window, broadcast_bytes):
        # Materialize between shards so tasks only need one broadcast shard at a time.
        docs = materialize(docs) if prior_hit_cols else docs
        docs = with_struct_fields(
            docs, map_texts(partial(_find_hits, shard), _HITS_TYPE, *prior_hit_cols)
        )
        prior_hit_cols = [col("hit_spans"), col("item_ids")]
    return docs


def _broadcast_windows(
    benchmark: DataFrame, window: int, broadcast_bytes: int
) -> Iterator[BroadcastResource]:
    """Broadcast the distinct windows and their item ids, sorted by hash, in shards of about `broadcast_bytes`."""
    spark = benchmark.sparkSession
    items = benchmark.select(col("item_id").cast("string"), col("text").cast("string"))
    with Workspace(spark, "benchmark") as workspace:
        windows = workspace.store(
            map_batches(
                items, partial(_extract_windows, window), _WINDOWS_SCHEMA
            ).distinct()
        )
        entry_bytes = (
            octet_length("words")
            + zeroifnull(octet_length("item_id"))
            + _ENTRY_OVERHEAD_BYTES
        )
        num_shards = (
            1
            + windows.agg(zeroifnull(F.sum(entry_bytes))).first()[0] // broadcast_bytes
        )
        for shard_id in range(num_shards):
            shard = windows.filter(
                pmod(xxhash64("hash", "item_id"), lit(num_shards)) == shard_id
            ).toArrow()
            entries = shard.group_by(["hash", "n_words", "words"]).aggregate(
                [("item_id", "distinct")]
            )
            yield BroadcastResource(spark, _WindowIndex, entries.sort_by("hash"))


def _extract_windows(window: int, batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in chunk_batches(batches):
        words = Texts.of(batch["text"]).lower().words(ALPHANUMERIC)
        sizes = np.minimum(words.lengths, window)
        for size in distinct(sizes[sizes > 0]).tolist():
            counts = np.where(sizes == size, words.lengths - size + 1, 0)
            starts = concat_ranges(words.offsets[:-1], counts)
            yield {
                "hash": words.grams(size)[starts].view(np.int64),
                "n_words": np.full(len(starts), size),
                "words": _normalise_windows(words, starts, size),
                "item_id": batch["item_id"].take(lengths_to_row_indices(counts)),
            }


def _normalise_windows(words: Words, starts: np.ndarray, size: int) -> pa.Array:
    """Return each window's words joined by single spaces."""
    passages = words.cut(starts, starts + size)
    return pa.array(
        [b" ".join(text.translate(_SEPARATORS_TO_SPACES).split()) for text in passages],
        pa.binary(),
    )


class _WindowIndex:
    """A hash index of benchmark windows that handles hash collisions."""

    def __init__(self, entries: pa.Table):
        hashes = entries["hash"].to_numpy()
        starts = np.flatnonzero(run_start_mask(hashes))
        self._index = HashIndex(hashes[starts])
        self._firsts = starts
        self._counts = np.diff(starts, append=len(hashes))
        self._words = entries["words"].combine_chunks()
        self._sizes = distinct(entries["n_words"].to_numpy()).tolist()
        self.item_ids = entries["item_id_distinct"].combine_chunks()

    def occurrences(self, words: Words) -> np.ndarray:
        """Return verified matches as a (3, n) array of start, stop and entry index, sorted by start."""
        matches = [np.zeros((3, 0), np.int64)]
        for size in self._sizes:
            starts, hash_idx = self._index.find(words.grams(size).view(np.int64))
            counts = self._counts[hash_idx]
            starts = np.repeat(starts, counts)
            entry_idx = concat_ranges(self._firsts[hash_idx], counts)
            in_bounds = (
                starts + size
                <= words.offsets[np.searchsorted(words.offsets, starts, "right")]
            )
            is_match = pc.equal(
                _normalise_windows(words, starts, size), self._words.take(entry_idx)
            ).to_numpy(False)
            matches.append(
                np.stack([starts, starts + size, entry_idx])[:, in_bounds & is_match]
            )
        matches = np.concatenate(matches, axis=1)
        return matches[:, np.argsort(matches[0])]


def _find_hits(
    part: BroadcastResource,
    texts: Texts,
    known_spans: pa.ListArray | None = None,
    known_items: pa.ListArray | None = None,
) -> pa.StructArray:
    index = part.value
    words = texts.lower().words(ALPHANUMERIC)
    empty = np.zeros(0, np.int64)
    spans = (
        [(empty, empty)] * len(texts)
        if known_spans is None
        else list(spans_by_row(known_spans))
    )
    item_ids = [[]] * len(texts) if known_items is None else known_items.to_pylist()

    hits = index.occurrences(words)
    hit_offsets = np.searchsorted(hits[0], words.offsets)
    for i in np.flatnonzero(np.diff(hit_offsets)):
        doc_hits = hits[:, hit_offsets[i] : hit_offsets[i + 1]]
        spans[i] = merge_spans(
            *np.append(spans[i], doc_hits[:2] - words.offsets[i], axis=1)
        )
        item_ids[i] = sorted(
            {
                *item_ids[i],
                *index.item_ids.take(distinct(doc_hits[2]))
                .flatten()
                .unique()
                .to_pylist(),
            }
        )
    return struct_array(
        n_words=words.lengths,
        n_hit=total_span_lengths(spans),
        hit_spans=spans_column(spans),
        item_ids=pa.array(item_ids, pa.list_(pa.string())),
    )
