"""Tests for the label model, the quality labelling rules and the weakly supervised classifier."""

import re

import numpy as np
import pytest
from pyspark.sql.functions import avg, struct

from tests.helpers import assert_rows_equal, get_final_plan, create_df
from tests.llm import brute_force
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    generate_overlapping_documents,
    documents,
    generate_corrupted_text,
    make_edge_case_documents,
    generate_prose,
)
from webtally.llm.quality_classifier import QualityClassifier
from webtally.llm.quality_rules import assess_quality, measure
from webtally.llm.weak_labels import LabelModel

CLEAN = [(doc_id, generate_prose(doc_id, 60 + doc_id)) for doc_id in range(200)]
CORRUPTED = [
    (doc_id, generate_corrupted_text(doc_id, 60 + doc_id % 100))
    for doc_id in range(1000, 1040)
]


def test_label_model_recovers_accuracies_without_ground_truth(spark):
    rng, num_rows = np.random.default_rng(1), 30_000
    is_good = rng.random(num_rows) < 0.7
    true_accuracies = {
        "a": (0.95, 0.9),
        "b": (0.9, 0.6),
        "c": (0.7, 0.8),
        "d": (0.8, 0.5),
    }
    votes = [
        np.where(
            (rng.random(num_rows) < np.where(is_good, *accuracy)) == is_good, 1, -1
        )
        * (rng.random(num_rows) < 0.8)
        for accuracy in true_accuracies.values()
    ]
    votes_df = create_df(
        spark, "a int, b int, c int, d int", np.transpose(votes).tolist()
    )
    model = LabelModel.fit(votes_df)
    assert model.good_share == pytest.approx(0.7, abs=0.02)
    for name, accuracy in model.accuracies.items():
        assert (accuracy.on_good, accuracy.on_bad) == pytest.approx(
            true_accuracies[name], abs=0.03
        )
    assert votes_df.agg(avg(model.posterior(struct("*")))).first()[0] == pytest.approx(
        model.good_share, abs=1e-3
    )


def test_text_statistics_match_brute_force(spark):
    texts = [
        "a\n\n \na\n \na \r\na",
        "a a a a",
        "a b c a b",
        "a b c 1 a b c 1x a b c! a b c",
        "#*$ %&| <>",
    ]
    corpus = [
        *generate_overlapping_documents(1, 40),
        *make_edge_case_documents(900),
        *CORRUPTED[:4],
        *enumerate(texts, 800),
        (700, generate_prose(1, 200_000) * 2),
    ]
    actual = measure(documents(spark, corpus))
    actual = actual.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    )
    assert_rows_equal(
        actual,
        [
            (doc_id, *brute_force.compute_text_statistics(text))
            for doc_id, text in corpus
        ],
    )


def test_measure_uses_no_python_udfs_or_shuffles(spark):
    assert not re.search(
        "Python|Arrow|Pandas|Exchange",
        get_final_plan(measure(create_df(spark, DOCUMENTS_SCHEMA, CLEAN[:3]))),
    )


def test_rules_drop_low_quality_documents_but_keep_clean_ones_with_repeated_lines(
    spark,
):
    repeated_lines = "".join(f"\n{letter}" for letter in "abcdefghij" * 3)
    docs_with_repeats = [
        (doc_id, generate_prose(doc_id, 300) + repeated_lines)
        for doc_id in range(300, 330)
    ]
    short_docs = [(400, generate_prose(1, 49)), (401, None), (None, "")]
    assessed = assess_quality(
        documents(
            spark,
            [
                *CLEAN,
                *CORRUPTED,
                *docs_with_repeats,
                *short_docs,
                (402, generate_prose(1, 50)),
                CLEAN[0],
            ],
        )
    )
    assert (
        assessed.where(
            "doc_id BETWEEN 300 AND 329 AND votes.repeated_lines = -1"
        ).count()
        > 15
    )
    assert_rows_equal(
        assessed.where("kept").select("doc_id"),
        zip([*range(200), *range(300, 330), 402, 0]),
    )
    assert assessed.where("base_failed AND kept").isEmpty()


def test_keeps_all_documents_in_clean_corpus(spark):
    docs = documents(spark, CLEAN)
    assert assess_quality(docs).where("NOT kept").isEmpty()
    assert_rows_equal(QualityClassifier.fit(docs).accepted(docs), CLEAN)


def test_classifies_unseen_documents_of_any_length(spark):
    classifier = QualityClassifier.fit(
        documents(
            spark,
            [
                *CLEAN,
                *CORRUPTED,
                *make_edge_case_documents(900),
                CLEAN[0],
                (None, "Id."),
            ],
        )
    )
    clean_docs = [
        (doc_id, generate_prose(5000 + doc_id, length))
        for doc_id, length in enumerate((4, 15, 90, 700, 200_000))
    ]
    clean_docs += [clean_docs[2], (None, generate_prose(1, 30))]
    corrupted_docs = [
        (doc_id, generate_corrupted_text(doc_id, length))
        for doc_id, length in enumerate((90, 90, 90, 90, 100_000), 10)
    ]
    assert_rows_equal(
        classifier.accepted(
            documents(spark, [*clean_docs, *corrupted_docs, (20, None), (21, " \n")])
        ),
        clean_docs,
    )
    assert classifier.label_model.good_share == pytest.approx(200 / 240, abs=0.03)
