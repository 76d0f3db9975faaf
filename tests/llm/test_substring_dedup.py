"""Tests for word-level substring deduplication."""

import re

import pytest

from tests.helpers import assert_rows_equal, rows
from tests.llm import brute_force
from tests.llm.corpora import (
    generate_overlapping_documents,
    documents,
    make_edge_case_documents,
    generate_passage,
)
from webtally.llm import excerpts
from webtally.llm.substring_dedup import remove_repeated_words
from webtally.runtime import session_settings


def outcome(result) -> list[tuple]:
    result_rows = rows(
        result.select("doc_id", "n_words", "n_removed", "removed_spans", "kept_text")
    )
    return [
        (*row, " ".join(re.findall(brute_force.WHITESPACE_WORD_PATTERN, kept_text)))
        for *row, kept_text in result_rows
    ]


@pytest.mark.parametrize(
    "min_words, hot_words",
    [(35, 1 << 18), (35, 400), (35, 0), (10, 100), (2, 50), (1, 20)],
)
def test_dedup_matches_brute_force(spark, many_tasks, min_words, hot_words):
    corpus = generate_overlapping_documents(min_words, 120) + make_edge_case_documents(
        9000
    )
    result = remove_repeated_words(documents(spark, corpus), min_words, hot_words)
    assert_rows_equal(
        outcome(result), brute_force.deduplicate_word_windows(corpus, min_words)
    )


@pytest.mark.parametrize("hot_words", [1 << 18, 0])
def test_handles_groups_spanning_arrow_batches(spark, hot_words):
    corpus = generate_overlapping_documents(3, 30)
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}):
        result = outcome(
            remove_repeated_words(documents(spark, corpus), hot_words=hot_words)
        )
    assert_rows_equal(result, brute_force.deduplicate_word_windows(corpus, 35))


@pytest.mark.parametrize("length, removed", [(34, 0), (35, 35)])
def test_detects_isolated_duplicate_at_every_alignment(spark, length, removed):
    def make_text(seed: int, copy_index: int, prefix_length: int) -> str:
        return f"{generate_passage(10_000 + 2 * seed + copy_index, prefix_length)} own{copy_index} {generate_passage(seed, length)} end{copy_index}"

    prefix_lengths = [(first, second) for first in range(18) for second in range(18)]
    corpus = [
        (2 * i + copy_index, make_text(i, copy_index, pair[copy_index]))
        for i, pair in enumerate(prefix_lengths)
        for copy_index in (0, 1)
    ]
    assert set(
        rows(remove_repeated_words(documents(spark, corpus)).select("n_removed"))
    ) == {(removed,)}


def test_preserves_whitespace_in_remaining_text(spark):
    shared = generate_passage(1, 40)
    corpus = [
        (1, f" One\n\ntwo {shared}\tthree  four\n"),
        (2, shared.replace(" ", "\n")),
        (3, "\tas it  was "),
    ]
    result = remove_repeated_words(documents(spark, corpus))
    kept_text_by_id = dict(rows(result.select("doc_id", "kept_text")))
    assert kept_text_by_id == {
        1: " One\n\ntwo three  four\n",
        2: "",
        3: "\tas it  was ",
    }


def test_detects_duplicates_at_end_of_long_documents(spark):
    corpus = [
        (1, f"{generate_passage(1, 300_000)} {generate_passage(2, 40)}"),
        (2, generate_passage(2, 40)),
        (3, "z " * 500_000),
    ]
    result = remove_repeated_words(documents(spark, corpus))
    assert dict(rows(result.select("doc_id", "n_removed"))) == {
        1: 40,
        2: 40,
        3: 500_000,
    }


def test_removes_high_frequency_passage_from_all_documents(spark):
    docs = spark.range(30_000).selectExpr(
        "id AS doc_id", f"concat('a', id, ' {generate_passage(3, 36)} b', id) AS text"
    )
    result = remove_repeated_words(docs)
    assert result.filter("kept_text <> concat('a', doc_id, ' b', doc_id)").isEmpty()


def test_avoids_shuffling_unique_text_around_common_phrase(spark, monkeypatch):
    run_counts = []
    original_shared_runs = excerpts._shared_runs

    def counting_shared_runs(*args):
        run_counts.append(original_shared_runs(*args).count())
        return original_shared_runs(*args)

    monkeypatch.setattr(excerpts, "_shared_runs", counting_shared_runs)
    corpus = [
        (
            i,
            f"{generate_passage(i, 20)} {generate_passage(0, 16)} {generate_passage(5000 + i, 20)}",
        )
        for i in range(1, 2001)
    ]
    assert (
        remove_repeated_words(documents(spark, corpus))
        .filter("n_removed > 0")
        .isEmpty()
    )
    assert run_counts[0] < len(corpus) / 2


def test_duplicate_rows_count_as_one_document_and_null_ids_are_included(spark):
    text = generate_passage(4, 40)
    other_text = generate_passage(5, 40)
    result = remove_repeated_words(
        documents(spark, [(7, text), (7, text), (None, other_text), (7, other_text)])
    )
    expected = [(7, text, 0), (7, text, 0), (None, other_text, 40), (7, other_text, 40)]
    assert_rows_equal(result.select("doc_id", "text", "n_removed"), expected)
