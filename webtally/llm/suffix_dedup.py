"""Deduplicate long byte strings using a suffix array, keeping the first occurrence.

Spark partitions the suffixes by anchor (see `excerpts`), so suffixes with a long common prefix are co-located. Each
block is then sorted with the blockwise method of Karkkainen (2007): a difference-cover sample of the suffixes is
ranked first, then each bucket of suffixes is sorted on its leading bytes, and remaining ties are broken by comparing
two sample ranks. Only the sample and one bucket are held at a time, and comparison cost is independent of repeat
length.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from webtally.llm.arrays import (
    distinct,
    group_minimum,
    concat_ranges,
    refine_sort_order,
    struct_array,
)
from webtally.llm.documents import map_texts, enrich_documents
from webtally.llm.excerpts import ExcerptBlock, find_repeated_spans
from webtally.llm.spans import (
    SPANS_TYPE,
    total_span_lengths,
    merge_spans,
    spans_by_row,
    spans_column,
)
from webtally.llm.texts import Texts

# A difference cover: every remainder modulo the period is the difference of two of its members.
PERIOD = 32
DIFFERENCE_COVER = (0, 1, 2, 3, 7, 11, 19)

_RESULT_TYPE = f"struct<n_bytes long, n_removed long, removed_spans {SPANS_TYPE}, kept_bytes binary>"


def remove_repeated_bytes(
    docs: DataFrame,
    min_bytes: int = 100,
    bucket_size: int = 1 << 16,
    hot_bytes: int = 1 << 20,
) -> DataFrame:
    """Remove every byte covered by a substring of `min_bytes` bytes that also occurs earlier in the corpus.

    Occurrences are ordered by document id, then by start offset. Substrings are matched on the original UTF-8 input,
    may overlap, and never cross document boundaries. Adds `n_bytes`, `n_removed`, the merged `removed_spans`
    (`start`, `stop`) and `kept_bytes`, which is binary because a span may end inside a multi-byte character.

    Nothing is removed from null, empty or short texts, and long texts are not truncated. Duplicate rows count as one
    document and do not match each other; null ids sort last. Empty input returns an empty result. Other columns are
    preserved unless an output column has the same name. `bucket_size` (suffixes sorted at once) and `hot_bytes`
    (text per anchor) bound memory usage and do not affect the result.
    """
    if min_bytes < 8:
        raise ValueError("min_bytes must be at least 8")
    spans = find_repeated_spans(docs, SuffixMatcher(min_bytes, bucket_size), hot_bytes)
    return enrich_documents(
        docs,
        spans,
        lambda matches: map_texts(_remove_spans, _RESULT_TYPE, matches["spans"]),
    )


class SuffixSorter:
    """Sorts a text's suffixes on at least their first `depth` bytes, treating the text as zero-padded."""

    def __init__(self, text: Texts, depth: int):
        self._depth = depth
        self._periods = len(text.raw) // PERIOD + 2
        self._octets = text.octets(">", padding=depth + 4 * PERIOD)
        remainders = np.arange(PERIOD)
        is_sampled = np.isin(
            (remainders[:, None] + remainders) % PERIOD, DIFFERENCE_COVER
        )
        self._shift = np.argmax(is_sampled[:, None] & is_sampled[None], axis=2).ravel()
        self._member = np.searchsorted(DIFFERENCE_COVER, remainders)
        self._ranks = self._rank_sample()

    def buckets(
        self, suffixes: np.ndarray, bucket_size: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the suffix array in buckets of about `bucket_size`, each with a mask of where the prefix changes."""
        prefix_keys = self._keys(suffixes)
        splitters = distinct(np.sort(prefix_keys[::64])[:: max(1, bucket_size // 64)])[
            1:
        ]
        bucket_ids = np.searchsorted(splitters, prefix_keys, "right")
        for bucket in range(len(splitters) + 1):
            order = suffixes[bucket_ids == bucket]
            self._break_ties(order, self._sort_on_period(order))
            yield order, self._begins_prefix(order)

    def _keys(self, positions: np.ndarray) -> np.ndarray:
        return self._octets[positions].astype(np.uint64)

    def _sort_on_period(self, order: np.ndarray) -> np.ndarray:
        """Sort suffixes in place on their first `PERIOD` bytes and return a mask of tie-group starts."""
        is_first = np.arange(len(order)) == 0
        for depth in range(0, PERIOD, 8):
            refine_sort_order(order, is_first, self._keys(order + depth))
        return is_first

    def _sample_index(self, positions: np.ndarray) -> np.ndarray:
        return (
            positions // PERIOD * len(DIFFERENCE_COVER)
            + self._member[positions & (PERIOD - 1)]
        )

    def _rank_sample(self) -> np.ndarray:
        """Rank the sampled suffixes by prefix doubling, relying on the sample repeating every `PERIOD` positions."""
        positions = (
            PERIOD * np.arange(self._periods)[:, None] + DIFFERENCE_COVER
        ).ravel()
        is_first = self._sort_on_period(positions)
        order = self._sample_index(positions)
        ranks = np.ones(
            len(order) + len(DIFFERENCE_COVER) * (self._depth // PERIOD + 1), np.int32
        )
        ranks[order] = np.cumsum(is_first)
        periods = 1
        while periods * PERIOD < self._depth:
            refine_sort_order(
                order, is_first, ranks[order + periods * len(DIFFERENCE_COVER)]
            )
            ranks[order] = np.cumsum(is_first)
            periods *= 2
        return ranks

    def _break_ties(self, order: np.ndarray, is_first: np.ndarray) -> None:
        """Quicksort all tie groups at once, comparing suffixes by rank at a shift that puts both in the sample."""
        indices = np.arange(len(order))
        is_unresolved = np.ones(len(order), bool)
        while True:
            is_unresolved &= ~(is_first & np.roll(is_first, -1))
            indices = indices[is_unresolved]
            is_first = is_first[is_unresolved]
            if not len(indices):
                return
            tied, starts = order[indices], np.flatnonzero(is_first)
            sizes = np.diff(starts, append=len(tied))
            pivots = np.repeat(tied[starts + sizes // 2], sizes)
            shift = self._shift[
                (tied & (PERIOD - 1)) * PERIOD + (pivots & (PERIOD - 1))
            ]
            ranks, pivot_ranks = (
                self._ranks[self._sample_index(suffixes + shift)]
                for suffixes in (tied, pivots)
            )
            comparison = np.sign(ranks - pivot_ranks)
            permutation = np.arange(len(tied))
            refine_sort_order(permutation, is_first, comparison)
            order[indices], is_unresolved = (
                tied[permutation],
                comparison[permutation] != 0,
            )

    def _begins_prefix(self, order: np.ndarray) -> np.ndarray:
        """Return a mask of suffixes whose common prefix with the previous suffix is shorter than `depth` bytes."""
        differs = np.arange(len(order)) == 0
        for depth in (*range(0, self._depth - 8, 8), self._depth - 8):
            keys = self._octets[order + depth].view(np.uint64)
            differs[1:] |= keys[1:] != keys[:-1]
        return differs


@dataclass(frozen=True)
class SuffixMatcher:
    """Finds duplicate byte windows as intervals of a block's suffix array."""

    window: int
    bucket_size: int
    stride = 1
    keeps_first = True

    @property
    def probe(self) -> int:
        return self.window

    @property
    def gram(self) -> int:
        return min(32, max(8, self.window // 3))

    def units(self, texts: Texts) -> Texts:
        return texts

    def earliest(self, block: ExcerptBlock) -> np.ndarray:
        earliest = np.arange(block.units.offsets[-1])
        suffixes = concat_ranges(block.units.offsets[:-1], block.probes)
        for order, is_new_prefix in SuffixSorter(block.units, self.window).buckets(
            suffixes, self.bucket_size
        ):
            earliest[order] = group_minimum(order, is_new_prefix)
        return earliest


def _remove_spans(texts: Texts, spans: pa.ListArray) -> pa.StructArray:
    merged = [merge_spans(starts, stops) for starts, stops in spans_by_row(spans)]
    deduplicated = [
        b"".join(
            texts.cut(begin + np.append(0, stops), begin + np.append(starts, length))
        )
        for begin, length, (starts, stops) in zip(texts.offsets, texts.lengths, merged)
    ]
    return struct_array(
        n_bytes=texts.lengths,
        n_removed=total_span_lengths(merged),
        removed_spans=spans_column(merged),
        kept_bytes=pa.array(deduplicated, pa.binary()),
    )
