"""Remove every occurrence of long repeated word sequences, using fixed-block anchors.

Each text is split into non-overlapping blocks of half the window size, so every window contains a complete block.
The blocks form the index, which is probed at every position with a block-sized sliding window. The index and probes
are co-partitioned (see `excerpts`). Hits are then extended left and right while their words match.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from webtally.llm.arrays import (
    group_minimum,
    lengths_to_row_indices,
    concat_ranges,
    refine_sort_order,
    run_start_mask,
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
from webtally.llm.texts import Texts, Words, string_array

_RESULT_TYPE = f"struct<n_words long, n_removed long, removed_spans {SPANS_TYPE}, kept_text string>"


def remove_repeated_words(
    docs: DataFrame, min_words: int = 35, hot_words: int = 1 << 18
) -> DataFrame:
    """Remove every word covered by a sequence of `min_words` words that occurs more than once in the corpus.

    Words are split on ASCII whitespace and compared exactly. Duplicates are detected on the original input and all
    occurrences are removed, including repeats within a document. Adds `n_words`, `n_removed`, the merged
    `removed_spans` (`start` and `stop` word offsets) and `kept_text`, which preserves the remaining words' spacing.

    Nothing is removed from null, empty or short texts, and long texts are not truncated. Duplicate rows count as one
    document and do not match each other; a null id is treated like any other id. Empty input returns an empty result.
    Other columns are preserved unless an output column has the same name. `hot_words` (text per anchor) bounds memory
    usage and does not affect the result.
    """
    if min_words < 1:
        raise ValueError("min_words must be at least 1")
    spans = find_repeated_spans(docs, BlockMatcher(min_words), hot_words)
    return enrich_documents(
        docs,
        spans,
        lambda matches: map_texts(_remove_spans, _RESULT_TYPE, matches["spans"]),
    )


@dataclass(frozen=True)
class BlockMatcher:
    """Finds duplicate word windows by extending fixed-block matches."""

    window: int
    keeps_first = False

    @property
    def probe(self) -> int:
        return (self.window + 1) // 2

    @property
    def stride(self) -> int:
        return self.probe

    @property
    def gram(self) -> int:
        return min(6, (self.probe + 1) // 2)

    def units(self, texts: Texts) -> Words:
        return texts.words()

    def earliest(self, block: ExcerptBlock) -> np.ndarray:
        """Return the position of each window's earliest match, or its own position if there is none.

        All hits on a fixed block are extended together rather than pairwise, as a group that splits where words differ.
        """
        margin = self.window - self.probe
        hits, rows, is_first = self._hits(block)
        begin = block.units.offsets[rows]
        end = block.units.offsets[rows + 1]
        word_ids = np.pad(_word_ids(block.units), (0, self.window))

        def get_word_ids_at(offset: int) -> np.ndarray:
            """Return the word id at `offset` from each hit, or a unique sentinel if outside the excerpt."""
            positions = hits + offset
            return np.where(
                (begin <= positions) & (positions < end),
                word_ids[positions],
                ~np.arange(len(hits)),
            )

        order = np.arange(len(hits))
        for offset in range(self.probe):
            refine_sort_order(order, is_first, get_word_ids_at(offset)[order])

        right_order = order.copy()
        right_is_first = is_first.copy()
        right_group_ids = np.zeros((margin + 1, len(hits)), np.int32)
        for extension in range(1, margin + 1):
            refine_sort_order(
                right_order,
                right_is_first,
                get_word_ids_at(self.probe + extension - 1)[right_order],
            )
            right_group_ids[extension, right_order] = np.cumsum(right_is_first)

        # Hits share a window if they match for `extension` words to the left and the rest of the margin to the right.
        earliest = np.arange(block.units.offsets[-1])
        for extension in range(margin + 1):
            refine_sort_order(order, is_first, get_word_ids_at(-extension)[order])
            window_order = order.copy()
            window_is_first = is_first.copy()
            refine_sort_order(
                window_order,
                window_is_first,
                right_group_ids[margin - extension][window_order],
            )
            is_repeated = ~(window_is_first & np.roll(window_is_first, -1))
            windows = hits[window_order[is_repeated]] - extension
            earliest[windows] = np.minimum(
                earliest[windows], group_minimum(windows, window_is_first[is_repeated])
            )
        return earliest

    def _hits(self, block: ExcerptBlock) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the positions, excerpt indices and group-start mask of matching probes, grouped by fixed block."""
        rows = lengths_to_row_indices(block.probes)
        positions = concat_ranges(block.units.offsets[:-1] + block.lead, block.probes)
        is_indexed = (
            concat_ranges(block.start + block.lead, block.probes) % self.stride == 0
        )
        order = np.arange(len(positions))
        is_first = run_start_mask(block.key[rows])
        refine_sort_order(order, is_first, block.units.grams(self.probe)[positions])
        is_hit = ~group_minimum(~is_indexed[order], is_first) & ~(
            is_first & np.roll(is_first, -1)
        )
        return positions[order[is_hit]], rows[order[is_hit]], is_first[is_hit]


def _word_ids(words: Words) -> np.ndarray:
    """Dictionary-encode words so that two ids are equal if and only if the words are equal."""
    boundaries = np.column_stack([words.starts, words.stops]).ravel()
    buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(words.texts.raw)]
    words_and_gaps = pa.Array.from_buffers(
        pa.large_binary(), len(boundaries) - 1, buffers
    )
    return (
        words_and_gaps.take(np.arange(0, len(boundaries), 2))
        .dictionary_encode()
        .indices.to_numpy()
    )


def _remove_spans(texts: Texts, spans: pa.ListArray) -> pa.StructArray:
    words = texts.words()
    merged = [merge_spans(starts, stops) for starts, stops in spans_by_row(spans)]
    return struct_array(
        n_words=words.lengths,
        n_removed=total_span_lengths(merged),
        removed_spans=spans_column(merged),
        kept_text=string_array(
            [
                words.without(text_index, *row_spans)
                for text_index, row_spans in enumerate(merged)
            ]
        ),
    )
