"""Train a toxicity classifier on labelled documents and score documents with it."""

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, struct

from webtally.llm.arrays import mix64, lengths_to_row_indices
from webtally.llm.documents import with_struct_fields
from webtally.llm.linear import FtrlConfig, LinearScorer, sample_labelled_documents
from webtally.llm.texts import ALPHANUMERIC, Texts

# Word offsets for each feature type: unigrams, bigrams, and skip-grams with a gap of one or two words.
_PATTERNS = ([0], [0, 1], [0, 2], [0, 3])
_STEM_BYTES = (4, 5, 6, 7)

LEARNER = FtrlConfig(alpha=0.5, l1=2.0, epochs=10, prior_examples=16)


def word_features(texts: Texts) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield feature hashes and row indices for the word prefixes, n-grams and skip-grams of each full text.

    Prefixes approximate stemming, so inflected forms share features.
    """
    words = texts.lower().words(ALPHANUMERIC)
    row_indices = lengths_to_row_indices(words.lengths)
    prefixes = words.leading(8)
    word_sizes = words.stops - words.starts
    for stem_size in _STEM_BYTES:
        word_indices = np.flatnonzero(word_sizes >= stem_size)
        yield mix64(prefixes[word_indices] << (64 - 8 * stem_size)), row_indices[
            word_indices
        ]
    for pattern_id, offsets in enumerate(_PATTERNS):
        hashes = words.patterns(offsets) + np.uint64(pattern_id << 32)
        is_same_row = row_indices[: len(hashes)] == row_indices[offsets[-1] :]
        yield hashes[is_same_row], row_indices[: len(hashes)][is_same_row]


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 100_000,
    learner: FtrlConfig = LEARNER,
) -> LinearScorer:
    """Fit a toxicity classifier on text features only, using `labels` (`doc_id`, `toxic` as 0 or 1).

    Samples at most `max_examples` labelled ids by hash. Labels with a null id or value are ignored, and multiple
    labels for an id are averaged. Documents are deduplicated by id, and null text is treated as empty.
    """
    valid_labels = labels.filter("doc_id IS NOT NULL AND toxic IS NOT NULL")
    mean_labels = valid_labels.groupBy("doc_id").agg(
        avg(col("toxic").cast("double")).alias("label")
    )
    examples = sample_labelled_documents(
        docs.select("doc_id", "text"),
        mean_labels,
        ["doc_id"],
        max_examples,
        count_keys_first=True,
    )
    return learner.fit(examples, word_features)


def score_toxicity(docs: DataFrame, model: LinearScorer) -> DataFrame:
    """Add a `toxicity` score between 0 and 1 without a shuffle.

    The score depends only on the row's full text, so identical texts get identical scores. Null or empty text gets
    the model's base rate, and a model trained without labels returns 0.5. Empty input produces an empty result.
    Other columns are preserved unless their name conflicts with an output column.
    """
    return with_struct_fields(
        docs, struct(model.probability(docs.sparkSession).alias("toxicity"))
    )
