"""Weakly supervised document quality classifier.

Overlapping heuristic labellers vote on every document, and expectation-maximisation estimates each labeller's
accuracy. The resulting posteriors are used as soft labels to train a linear scorer on hashed features, including word
and word-shape features that the labellers do not use.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct

from webtally.llm.arrays import (
    mix64,
    lengths_to_row_indices,
    run_start_mask,
    struct_array,
)
from webtally.llm.documents import (
    KEY,
    document_key,
    map_texts,
    filter_by_annotation,
    with_struct_fields,
)
from webtally.llm.linear import FtrlConfig, LinearScorer, sample_labelled_documents
from webtally.llm.texts import Texts
from webtally.llm.weak_labels import LabelModel, vote_by_threshold
from webtally.runtime import Workspace, shuffle_cleanup

# Each labeller votes on the fraction of a document's words that have a given feature: good below the first threshold,
# bad above the second.
LABELLER_THRESHOLDS = {
    "with_symbol": (0.02, 0.12),
    "only_marks": (0.05, 0.2),
    "without_letter": (0.1, 0.7),
    "ending_in_mark": (0.05, 0.2),
    "in_capitals": (0.1, 0.5),
    "irregular": (0.1, 0.3),
    "stuttered": (0.05, 0.3),
    "echoed": (0.15, 0.4),
    "in_repeated_pair": (0.5, 0.85),
    "in_repeated_phrase": (0.2, 0.75),
}

LEARNER = FtrlConfig(alpha=0.3, l1=0.5)

_LOWER, _UPPER, _WIDE, _DIGIT, _STOP, _SHOUT, _SYMBOL, _OTHER = (
    1 << bit for bit in range(8)
)
_LETTER = _LOWER | _UPPER | _WIDE
_LONG_WORD_BYTES = 40
# Minimum denominator for word ratios, so that a single unusual word doesn't dominate a very short text.
_MIN_WORDS = 12
# A token emits one feature for each bin edge that its relative frequency in the text meets or exceeds.
_RATIO_BIN_EDGES = (0.02, 0.06, 0.12, 0.2, 0.3, 0.5, 0.75, 0.85)


@dataclass(frozen=True)
class QualityClassifier:
    """A label model of estimated labeller accuracies and a linear scorer trained on its posterior labels."""

    label_model: LabelModel
    scorer: LinearScorer

    @classmethod
    def fit(
        cls, docs: DataFrame, max_examples: int = 50_000, learner: FtrlConfig = LEARNER
    ) -> "QualityClassifier":
        """Fit the label model on all documents and train the scorer on a hash-based sample of `max_examples`.

        Null and blank texts are excluded, and duplicate rows count as one example. If there are no examples, every
        non-blank text scores 0.5.
        """
        texts = docs.select("doc_id", "text", *document_key())
        with Workspace(docs.sparkSession, "quality") as workspace, shuffle_cleanup(
            docs.sparkSession
        ):
            votes_df = workspace.store(with_labeller_votes(texts).select(*KEY, "votes"))
            label_model = LabelModel.fit(votes_df.select("votes.*"))
            labels = votes_df.select(
                *KEY, label_model.posterior(col("votes")).alias("label")
            ).distinct()
            return cls(
                label_model,
                learner.fit(
                    sample_labelled_documents(texts, labels, KEY, max_examples),
                    share_features,
                ),
            )

    def score(self, docs: DataFrame) -> DataFrame:
        """Add a `quality` score between 0 and 1, without a shuffle.

        The score depends only on the row's full text, so identical texts get the same score regardless of id. Null
        and blank texts score 0. Empty input returns an empty result. Other columns are preserved unless an output
        column has the same name.
        """
        has_words = coalesce(col("text").rlike(r"\S"), lit(False))
        quality = self.scorer.probability(docs.sparkSession) * has_words.cast("double")
        return with_struct_fields(docs, struct(quality.alias("quality")))

    def accepted(self, docs: DataFrame, min_quality: float = 0.5) -> DataFrame:
        """Return the rows that score at least `min_quality`, with their columns unchanged."""
        return filter_by_annotation(docs, self.score, col("quality") >= min_quality)


def with_labeller_votes(docs: DataFrame) -> DataFrame:
    """Drop null and blank texts, then add each labeller's input ratio and a `votes` struct."""
    ratios = map_texts(
        _compute_feature_ratios,
        f"struct<{', '.join(f'{name} double' for name in LABELLER_THRESHOLDS)}>",
    )
    votes = [
        vote_by_threshold(col(name), *limits).alias(name)
        for name, limits in LABELLER_THRESHOLDS.items()
    ]
    return with_struct_fields(docs.filter(col("text").rlike(r"\S")), ratios).withColumn(
        "votes", struct(*votes)
    )


def share_features(texts: Texts) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (feature hashes, row indices) for word, word-shape and repetition counts, normalised by text length."""
    features = _WordFeatures(texts)
    shapes = [
        features.classes << 8 | features.last,
        features.last,
        np.minimum(features.sizes // 8, 8),
    ]
    feature_groups = [
        *shapes,
        features.echoes(1),
        features.in_repeat(2),
        features.in_repeat(5),
    ]
    hashed = [
        mix64((group.astype(np.uint64) << 8) + group_id)
        for group_id, group in enumerate(feature_groups, 1)
    ]
    for tokens in (features.words.hashes, *hashed):
        sorted_keys = np.sort(features.rows << 32 | (tokens >> 32).view(np.int64))
        starts = np.flatnonzero(run_start_mask(sorted_keys))
        rows, token = sorted_keys[starts] >> 32, (
            sorted_keys[starts] & 0xFFFFFFFF
        ).view(np.uint64)
        ratio = np.diff(starts, append=len(sorted_keys)) / features.totals[rows]
        for bin_index, min_ratio in enumerate(_RATIO_BIN_EDGES):
            rows, token, ratio = (
                column[ratio >= min_ratio] for column in (rows, token, ratio)
            )
            yield mix64(token << 8 | bin_index), rows


def _byte_class(value: int) -> int:
    byte = bytes([value])
    class_checks = {
        0: byte.isspace(),
        _LOWER: byte.islower(),
        _UPPER: byte.isupper(),
        _WIDE: value > 127,
        _DIGIT: byte.isdigit(),
        _STOP: byte in b".,;:'\"()-",
        _SHOUT: byte in b"!?",
        _SYMBOL: byte in b"#*$%&|<>",
    }
    return next(
        (byte_class for byte_class, matches in class_checks.items() if matches), _OTHER
    )


_BYTE_CLASSES = bytes(map(_byte_class, range(256)))


class _WordFeatures:
    """Per-word features: row index, byte length, bitmask of byte `classes`, and class of the `last` byte."""

    def __init__(self, texts: Texts):
        self.words = words = texts.words()
        self.rows = lengths_to_row_indices(words.lengths)
        self.totals = np.maximum(words.lengths, _MIN_WORDS)
        self.sizes = words.stops - words.starts
        classes = np.frombuffer(texts.raw.translate(_BYTE_CLASSES), np.uint8)
        self.classes = np.bitwise_or.reduceat(classes, words.starts).astype(np.uint16)
        self.last = classes[words.stops - 1]

    def echoes(self, lag: int) -> np.ndarray:
        """Return a mask of words that equal the word `lag` positions earlier in the same text."""
        word_keys = self.words.hashes + self.rows.view(np.uint64)
        is_repeated = np.zeros(len(self.rows), bool)
        is_repeated[lag:] = word_keys[lag:] == word_keys[:-lag]
        return is_repeated

    def in_repeat(self, size: int) -> np.ndarray:
        """Return a mask of words that start an n-gram of `size` words occurring more than once in the same text."""
        starts = np.flatnonzero(
            self.rows[: max(0, len(self.rows) - size + 1)] == self.rows[size - 1 :]
        )
        ngrams = self.words.grams(size)[starts] + self.rows[starts].view(np.uint64)
        order = np.argsort(ngrams)
        is_first = run_start_mask(ngrams[order])
        is_repeated = np.zeros(len(self.rows), bool)
        is_repeated[starts[order[~(is_first & np.roll(is_first, -1))]]] = True
        return is_repeated


def _compute_feature_ratios(texts: Texts) -> pa.StructArray:
    features = _WordFeatures(texts)
    only_marks = features.classes & (_LETTER | _DIGIT) == 0
    is_all_caps = (features.classes & (_LOWER | _UPPER) == _UPPER) & (
        features.sizes > 2
    )
    has_mark = features.classes & (_SHOUT | _SYMBOL | _OTHER) != 0
    masks = {
        "with_symbol": features.classes & _SYMBOL != 0,
        "only_marks": only_marks,
        "without_letter": features.classes & _LETTER == 0,
        "ending_in_mark": features.last & (_SHOUT | _SYMBOL | _OTHER) != 0,
        "in_capitals": is_all_caps,
        "irregular": only_marks
        | is_all_caps
        | has_mark
        | (features.sizes > _LONG_WORD_BYTES),
        "stuttered": features.echoes(1),
        "echoed": features.echoes(1) | features.echoes(2) | features.echoes(3),
        "in_repeated_pair": features.in_repeat(2),
        "in_repeated_phrase": features.in_repeat(5),
    }
    counts = {
        name: np.bincount(features.rows[masks[name]], minlength=len(texts))
        for name in LABELLER_THRESHOLDS
    }
    return struct_array(
        **{name: count / features.totals for name, count in counts.items()}
    )
