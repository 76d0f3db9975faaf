"""Tests for the FTRL learner and toxicity scoring. The offensive words and phrases here are made up."""

import math
import random
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from tests.helpers import assert_rows_equal, create_df, rows, count_shuffled_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_prose
from webtally.llm.linear import (
    FtrlConfig,
    LinearScorer,
    compute_label_associations,
    sample_labelled_documents,
)
from webtally.llm.texts import Texts
from webtally.llm.toxicity import LEARNER, fit_toxicity, score_toxicity, word_features
from webtally.runtime import materialize

LABELS_SCHEMA = "doc_id long, toxic int"


def example(seed: int) -> tuple[str, int]:
    """Return a (text, label) pair. Toxic texts contain a toxic word or a skip-gram with a gap of exactly one word."""
    phrase = [
        "snarg",
        f"you x{seed} blorf",
        f"blorf x{seed} you",
        f"you {generate_prose(-seed, 9)} blorf",
    ][seed % 4]
    return (
        f"{generate_prose(seed, 20)} {phrase} {generate_prose(10**6 + seed, 20)}",
        int(seed % 4 < 2),
    )


@pytest.fixture(scope="module")
def training(spark):
    docs = [
        *((doc_id, example(doc_id)[0]) for doc_id in range(600)),
        (700, None),
        (None, "no id"),
    ]
    labels = [
        *((doc_id, example(doc_id)[1]) for doc_id in range(600)),
        (700, 0),
        (700, 0),
        (None, 1),
        (3, None),
    ]
    return documents(spark, docs), create_df(spark, LABELS_SCHEMA, labels)


@pytest.fixture(scope="module")
def model(training):
    return fit_toxicity(*training)


def test_ftrl_updates_match_published_algorithm():
    rng = random.Random(1)
    learner = FtrlConfig(alpha=0.4, beta=0.7, l1=1.5, l2=0.2, epochs=2)
    examples = [(rng.sample(range(12), 4), rng.random()) for _ in range(60)]
    z, n = [0.0] * 12, [0.0] * 12

    def compute_weight(i: int) -> float:
        l1 = 1.5 if i < 11 else 0
        return (
            0.0
            if abs(z[i]) <= l1
            else -(z[i] - math.copysign(l1, z[i])) / ((0.7 + n[i] ** 0.5) / 0.4 + 0.2)
        )

    for active_features, label in examples * 2:
        weights = {i: compute_weight(i) for i in active_features}
        gradient = 1 / (1 + math.exp(-sum(weights.values()))) - label
        for i in active_features:
            z[i] += (
                gradient
                - ((n[i] + gradient**2) ** 0.5 - n[i] ** 0.5) / 0.4 * weights[i]
            )
            n[i] += gradient**2
    learned_weights = learner.learn(
        [np.array(active_features) for active_features, _ in examples],
        [label for _, label in examples],
        12,
    )
    assert (
        learned_weights == pytest.approx([compute_weight(i) for i in range(12)])
        and 0 < np.count_nonzero(learned_weights) < 12
    )


def test_neutral_and_rare_features_have_low_label_association():
    examples = [np.array([0, 1 + i % 2, *([3] if i == 1 else [])]) for i in range(200)]
    neutral, non_toxic, toxic, rare = compute_label_associations(
        examples, [i % 2 for i in range(200)], 4, 16
    )
    assert [neutral, non_toxic, toxic, rare] == pytest.approx(
        [0, 100 / 116, 100 / 116, 1 / 17], abs=0.01
    )
    assert np.isfinite(compute_label_associations(examples, [0] * 200, 4, 16)).all()


def test_features_are_independent_of_other_rows_in_batch():
    def get_feature_hashes(texts: list, row: int) -> list[int]:
        feature_groups = word_features(Texts.of(pa.array(texts, pa.string())))
        return sorted(
            np.concatenate(
                [hashes[row_indices == row] for hashes, row_indices in feature_groups]
            ).tolist()
        )

    texts = ["one two", "three", "four five six seven", *EDGE_CASE_TEXTS]
    assert [get_feature_hashes(texts, row) for row in range(len(texts))] == [
        get_feature_hashes([text], 0) for text in texts
    ]


def test_sparse_model_classifies_unseen_texts_by_unigrams_and_skip_grams(spark, model):
    scored = score_toxicity(
        documents(
            spark, [(doc_id, example(doc_id)[0]) for doc_id in range(1000, 1200)]
        ),
        model,
    )
    assert all(
        (score >= 0.5) == example(doc_id)[1] for doc_id, _, score in rows(scored)
    )
    assert len(model.weights) < 100


def test_scores_edge_case_and_long_texts_without_truncation(spark, model):
    corpus = [*enumerate(EDGE_CASE_TEXTS), (None, ""), (50, f"{'la ' * 500_000}SNARG!")]
    scores = dict(
        rows(
            score_toxicity(documents(spark, corpus), model).select("doc_id", "toxicity")
        )
    )
    assert scores[0] == scores[1] == scores[None] and scores.pop(50) > 0.5
    assert all(0 < score < 0.5 for score in scores.values())


def test_sharded_training_is_independent_of_input_partitioning(spark, training, folder):
    docs, labels = training
    learner = replace(LEARNER, shard_bytes=60_000)
    fit_toxicity(docs, labels, learner=learner).save(spark, folder)
    retrained = fit_toxicity(
        docs.repartition(7), labels.repartition(2), learner=learner
    )
    assert_rows_equal(
        LinearScorer.load(spark, folder, word_features).weights, retrained.weights
    )


def test_sample_size_and_weight_count_are_capped(training):
    docs, labels = training
    assert (
        sample_labelled_documents(
            docs.union(docs), labels.filter("doc_id < 500").dropna(), ["doc_id"], 25
        ).count()
        == 25
    )
    assert (
        len(
            fit_toxicity(
                docs, labels, learner=replace(LEARNER, l1=0, max_weights=9)
            ).weights
        )
        == 9
    )


@pytest.mark.parametrize("repeats", [0, 3])
def test_sampling_shuffles_text_only_for_duplicate_ids(
    spark, training, monkeypatch, repeats
):
    monkeypatch.setattr(FtrlConfig, "fit", lambda learner, examples, features: examples)
    docs = training[0].union(
        documents(
            spark, [(doc_id, "another text") for doc_id in [*range(repeats), 900, 900]]
        )
    )
    assert (
        count_shuffled_rows(fit_toxicity(materialize(docs), training[1]), "text")
        == 2 * repeats
    )


@pytest.mark.parametrize("max_examples", [4, 100])
def test_count_keys_first_returns_same_sample_for_edge_case_rows(spark, max_examples):
    corpus = [
        (1, "a"),
        (1, "a"),
        (2, "b"),
        (2, "c"),
        (2, None),
        (3, None),
        (4, ""),
        (5, "d"),
        (None, "e"),
        (None, "e"),
    ]
    docs = documents(spark, corpus)
    labelled_ids = [1, 2, 3, 4, 5, 5, 6, None]
    labels = create_df(spark, LABELS_SCHEMA, [(doc_id, 1) for doc_id in labelled_ids])
    for df in (docs, docs.limit(0)):
        actual = sample_labelled_documents(
            df, labels, ["doc_id"], max_examples, count_keys_first=True
        )
        assert_rows_equal(
            actual, sample_labelled_documents(df, labels, ["doc_id"], max_examples)
        )


def test_scores_default_to_one_half_without_labels(spark, training):
    scored = score_toxicity(
        training[0], fit_toxicity(training[0], create_df(spark, LABELS_SCHEMA, []))
    )
    assert rows(scored.select("toxicity").distinct()) == [(0.5,)]
