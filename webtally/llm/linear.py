"""Sparse logistic regression over hashed text features, trained with FTRL-proximal (McMahan et al., 2013).

Examples are hash-partitioned into shards of bounded size. One task trains online on each shard, and the weights
are averaged (Mann et al., 2009). The model depends only on the examples, not on their order or partitioning.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, pmod, xxhash64

from webtally.llm.arrays import HashIndex, distinct
from webtally.llm.documents import (
    chunk_batches,
    map_batches,
    map_texts,
    count_text_bytes,
)
from webtally.llm.shared import BroadcastResource
from webtally.llm.texts import Texts
from webtally.operators.groups import top_n_per_group
from webtally.runtime import Workspace, shuffle_cleanup

# Returns two arrays per feature group: the 64-bit hashes of the active features and the text index of each hash.
FeatureExtractor = Callable[[Texts], Iterable[tuple[np.ndarray, np.ndarray]]]

_WEIGHTS_SCHEMA = "feature long, weight double"
# Feature ids are the upper 32 bits of their hashes, so they cannot collide with this id for the intercept.
_INTERCEPT = 1 << 32


@dataclass(frozen=True)
class LinearScorer:
    """A trained model: the `features` extractor and its non-zero `weights`, as an Arrow table sorted by feature."""

    features: FeatureExtractor
    weights: pa.Table

    def probability(self, spark: SparkSession) -> Column:
        """Return the probability of label 1 for the `text` column. Null or empty texts use only the intercept."""
        return map_texts(
            partial(
                _score,
                self.features,
                BroadcastResource(spark, _index_weights, self.weights),
            ),
            "double",
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the weights as a new Parquet table."""
        spark.createDataFrame(self.weights, _WEIGHTS_SCHEMA).coalesce(1).write.parquet(
            path
        )

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, features: FeatureExtractor
    ) -> "LinearScorer":
        """Load weights that were trained with the given feature extractor."""
        return cls(features, spark.read.parquet(path).toArrow().sort_by("feature"))


@dataclass(frozen=True)
class FtrlConfig:
    """FTRL hyperparameters. `alpha` and `beta` set the per-coordinate learning rates, and `l1` keeps weights sparse.

    Each task trains on about `shard_bytes` of text. Only the `max_weights` largest weights by magnitude are kept,
    which bounds the broadcast size. An active feature has the value 1 or, if `prior_examples` is set, its
    `compute_label_associations` score within the shard.
    """

    alpha: float = 0.5
    beta: float = 1.0
    l1: float = 1.0
    l2: float = 0.1
    epochs: int = 5
    shard_bytes: int = 12 << 20
    max_weights: int = 500_000
    prior_examples: float | None = None

    def fit(self, examples: DataFrame, features: FeatureExtractor) -> LinearScorer:
        """Train on rows of `doc_id`, `text` and `label` (a probability). With empty input, every score is 0.5."""
        train_df = examples.select(
            col("text").cast("string"), "label", xxhash64("doc_id", "text").alias("lot")
        )
        with Workspace(examples.sparkSession, "examples") as workspace, shuffle_cleanup(
            examples.sparkSession
        ):
            train_df = workspace.store(train_df)
            num_shards = 1 + count_text_bytes(train_df) // self.shard_bytes
            sharded_df = train_df.repartitionById(
                num_shards, pmod("lot", lit(num_shards)).cast("int")
            )
            sorted_df = sharded_df.sortWithinPartitions("lot", "label")
            shard_weights = map_batches(
                sorted_df, partial(self._learn_shard, features), _WEIGHTS_SCHEMA
            )
            avg_weights = shard_weights.groupBy("feature").agg(
                F.round(F.sum("weight") / num_shards, 9).alias("weight")
            )
            top_weights = avg_weights.orderBy(
                col("feature") != _INTERCEPT, -F.abs("weight"), "feature"
            ).limit(self.max_weights)
            return LinearScorer(features, top_weights.toArrow().sort_by("feature"))

    def learn(
        self, examples: Sequence[np.ndarray], labels: Sequence[float], size: int
    ) -> np.ndarray:
        """Fit `size` weights to examples given as active feature indices. The last weight is the intercept (no L1).

        The returned weights are scaled by the feature values, so scoring only has to sum those of active features.
        """
        values = np.ones(size)
        if self.prior_examples:
            values[:-1] = compute_label_associations(
                examples, labels, size, self.prior_examples
            )[:-1]
        # Per-coordinate state: the adjusted sum of gradients and the square root of the sum of squared gradients.
        grad_sums = np.zeros(size)
        grad_norms = np.zeros(size)
        l1 = np.append(np.full(size - 1, self.l1), 0)
        for _ in range(self.epochs):
            for indices, label in zip(examples, labels):
                active_sums = grad_sums[indices]
                active_norms = grad_norms[indices]
                active_values = values[indices]
                weights = self._weights(active_sums, active_norms, l1[indices])
                gradient = (
                    (1 + math.tanh((weights * active_values).sum() / 2)) / 2 - label
                ) * active_values
                grad_norms[indices] = new_norms = np.sqrt(active_norms**2 + gradient**2)
                grad_sums[indices] = (
                    active_sums
                    + gradient
                    - (new_norms - active_norms) / self.alpha * weights
                )
        return self._weights(grad_sums, grad_norms, l1) * values

    def _weights(
        self, grad_sums: np.ndarray, grad_norms: np.ndarray, l1: np.ndarray
    ) -> np.ndarray:
        return (np.clip(grad_sums, -l1, l1) - grad_sums) / (
            (self.beta + grad_norms) / self.alpha + self.l2
        )

    def _learn_shard(
        self, features: FeatureExtractor, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[dict]:
        examples, labels = [], []
        for batch in chunk_batches(batches):
            examples += _extract_feature_sets(features, Texts.of(batch["text"]))
            labels += batch["label"].to_pylist()
        if not examples:
            return
        # Drop features that occur in only one example: they are the majority and do not generalise.
        all_features = np.concatenate(examples)
        all_features.sort()
        index = HashIndex(
            distinct(all_features[1:][all_features[1:] == all_features[:-1]])
        )
        del all_features
        for i, feature_ids in enumerate(examples):
            examples[i] = np.append(index.find(feature_ids)[1], len(index.hashes))
        weights = self.learn(examples, labels, len(index.hashes) + 1)
        yield {
            "feature": np.append(index.hashes, _INTERCEPT)[weights != 0],
            "weight": weights[weights != 0],
        }


def compute_label_associations(
    examples: Sequence[np.ndarray],
    labels: Sequence[float],
    size: int,
    prior_examples: float,
) -> np.ndarray:
    """Return how many standard deviations each feature's mean label is from the mean over all feature occurrences.

    Each mean is smoothed with `prior_examples` average labels, so rare features score near 0. Used as feature values
    (following Wang and Manning, 2012), these scores keep the model from fitting a long text's label to its thousands
    of uninformative features.
    """
    counts = np.zeros(size)
    label_sums = np.zeros(size)
    for indices, label in zip(examples, labels):
        counts[indices] += 1
        label_sums[indices] += label
    base_rate = (label_sums.sum() + 1) / (counts.sum() + 2)
    return (
        np.abs(label_sums - base_rate * counts)
        / (counts + prior_examples)
        / math.sqrt(base_rate * (1 - base_rate))
    )


def sample_labelled_documents(
    docs: DataFrame,
    labels: DataFrame,
    keys: Sequence[str],
    max_examples: int,
    count_keys_first: bool = False,
) -> DataFrame:
    """Sample up to `max_examples` rows of `labels` by a hash of the join keys, and return one document for each.

    With `count_keys_first`, only the texts of sampled keys that have duplicates are shuffled, using a separate scan
    that adaptive query execution skips if there are none. This helps when the keys can be read without the texts.
    """
    labelled = docs.join(
        broadcast(labels.orderBy(xxhash64(*keys), *keys).limit(max_examples)),
        list(keys),
    )
    if not count_keys_first:
        return _deduplicate_by_key(labelled, keys)
    duplicate_keys = broadcast(
        labelled.groupBy(*keys).count().filter("count > 1").select(*keys)
    )
    deduped = _deduplicate_by_key(
        labelled.join(duplicate_keys, list(keys), "left_semi"), keys
    )
    return labelled.join(duplicate_keys, list(keys), "left_anti").unionByName(deduped)


def _deduplicate_by_key(docs: DataFrame, keys: Sequence[str]) -> DataFrame:
    return top_n_per_group(docs, keys, [xxhash64("text")], 1, "rank").drop("rank")


def _extract_feature_sets(features: FeatureExtractor, texts: Texts) -> list[np.ndarray]:
    pairs = distinct(
        np.concatenate(
            [
                rows << 32 | (hashes >> 32).view(np.int64)
                for hashes, rows in features(texts)
            ]
        )
    )
    return np.split(
        pairs.astype(np.uint32), np.searchsorted(pairs, np.arange(1, len(texts)) << 32)
    )


def _index_weights(weights: pa.Table) -> tuple[HashIndex, np.ndarray]:
    return HashIndex(weights["feature"].to_numpy()), weights["weight"].to_numpy()


def _score(
    features: FeatureExtractor, model: BroadcastResource, texts: Texts
) -> pa.Array:
    index, weights = model.value

    def match_features(feature_ids: np.ndarray, rows: np.ndarray) -> np.ndarray:
        positions, weight_indices = index.find(feature_ids)
        return rows[positions] << 32 | weight_indices

    hits = [
        match_features((hashes >> 32).view(np.int64), rows)
        for hashes, rows in features(texts)
    ]
    hits = distinct(
        np.concatenate(
            [
                *hits,
                match_features(np.full(len(texts), _INTERCEPT), np.arange(len(texts))),
            ]
        )
    )
    margins = np.bincount(hits >> 32, weights[hits & 0xFFFFFFFF], len(texts))
    return pa.array(1 / (1 + np.exp(-np.clip(margins, -500, 500))))
