"""Hashed word-shingle sets for documents, and a global shingle ordering."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from webtally.llm.arrays import distinct, lengths_to_offsets
from webtally.llm.count_sketch import cells, build_count_sketch
from webtally.llm.texts import Texts


def compute_shingle_sets(texts: Texts, shingle_size: int) -> list[np.ndarray]:
    """Return the sorted, distinct hashes of each text's lowercased word shingles.

    A text with fewer than `shingle_size` words produces a single shingle, or none if it has no words.
    """
    words = texts.lower().words()
    sizes = np.minimum(words.lengths, shingle_size)
    ngrams = {
        length: words.grams(length) for length in distinct(sizes[sizes > 0]).tolist()
    }
    return [
        (
            distinct(ngrams[length][start : stop - length + 1])
            if length
            else np.zeros(0, np.uint64)
        )
        for length, start, stop in zip(
            sizes.tolist(), words.offsets.tolist(), words.offsets[1:].tolist()
        )
    ]


@dataclass(frozen=True)
class ShingleOrder:
    """Orders shingles by ascending corpus frequency and splits them into fragments of equal total frequency.

    Frequencies are estimated with a count sketch. Any fixed order finds the same matches, but better estimates
    reduce the number of candidate pairs compared.
    """

    rank_of_cell: np.ndarray
    fragment_of_rank: np.ndarray

    @classmethod
    def of(cls, docs: DataFrame, shingle_size: int, n_fragments: int) -> "ShingleOrder":
        """Build the ordering from shingle counts over all documents."""
        counts = build_count_sketch(
            docs,
            lambda texts: np.concatenate(compute_shingle_sets(texts, shingle_size)),
        )
        distinct_counts = distinct(counts)
        ranks = (
            np.searchsorted(distinct_counts, counts)
            // (1 + (len(distinct_counts) >> 16))
        ).astype(np.uint16)
        cumulative_counts = lengths_to_offsets(
            np.bincount(ranks, counts).astype(np.int64)
        )
        return cls(
            ranks,
            (
                cumulative_counts[:-1] * n_fragments // (cumulative_counts[-1] + 1)
            ).astype(np.int16),
        )

    def keys(self, shingles: np.ndarray) -> np.ndarray:
        """Return sort keys for this ordering; equal shingles have equal keys."""
        return (
            self.rank_of_cell[cells(shingles)].astype(np.uint64) << 48 | shingles >> 16
        )

    def fragments(self, shingles: np.ndarray) -> np.ndarray:
        """Return the fragment index of each shingle."""
        return self.fragment_of_rank[self.rank_of_cell[cells(shingles)]]
