"""Tests for detecting and removing benchmark contamination."""

import numpy as np
import pyarrow as pa
import pytest

from tests.helpers import assert_rows_equal, get_final_plan, create_df, rows
from tests.llm import brute_force
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    generate_overlapping_documents,
    documents,
    make_edge_case_documents,
    generate_passage,
    words,
)
from webtally.llm.decontamination import (
    _WindowIndex,
    drop_contaminated,
    find_contamination,
    remove_hit_spans,
)
from webtally.llm.texts import Texts

BENCHMARK_SCHEMA = "item_id long, text string"


@pytest.mark.parametrize("broadcast_bytes", [64 << 20, 20_000])
def test_find_contamination_matches_brute_force(spark, broadcast_bytes):
    items = [
        (10, generate_passage(100, 120)),
        (9, "; ".join(words(101, 50)).title()),
        (100, generate_passage(100, 30)),
    ]
    items += [
        (9, generate_passage(102, 5)),
        (3, "X"),
        (4, None),
        (5, "?!"),
        (None, generate_passage(103, 40)),
        (3, "X"),
    ]
    corpus = [
        *generate_overlapping_documents(1, 80),
        *make_edge_case_documents(9000),
        (7000, f"{generate_passage(5, 200_000)}\n{generate_passage(102, 5)}"),
    ]
    contamination_df = find_contamination(
        documents(spark, corpus),
        create_df(spark, BENCHMARK_SCHEMA, items),
        broadcast_bytes=broadcast_bytes,
    )
    assert_rows_equal(
        contamination_df.select("doc_id", "n_words", "n_hit", "item_ids"),
        brute_force.compute_benchmark_overlap(corpus, items),
    )


def test_windows_do_not_cross_document_boundaries(spark):
    item_words = words(1, 13)
    docs = create_df(
        spark,
        DOCUMENTS_SCHEMA,
        [(1, " ".join(item_words[:6])), (2, " ".join(item_words[6:]))],
    ).coalesce(1)
    contamination_df = find_contamination(
        docs, create_df(spark, BENCHMARK_SCHEMA, [(1, " ".join(item_words))])
    )
    assert rows(contamination_df.select("n_hit")) == [(0,), (0,)]


def test_hash_collision_is_not_a_match():
    doc_words = Texts.of(pa.array(["one two"])).words()
    colliding_hashes = np.repeat(doc_words.grams(2).view(np.int64), 2)
    entries = {
        "hash": colliding_hashes,
        "n_words": [2, 2],
        "words": [b"not it", b"one two"],
        "item_id_distinct": [["1"], ["2"]],
    }
    assert _WindowIndex(pa.table(entries)).occurrences(doc_words).tolist() == [
        [0],
        [2],
        [1],
    ]


def test_drops_documents_with_at_least_five_percent_overlap(spark):
    item_text = generate_passage(1, 13)
    corpus = [
        (1, f"{generate_passage(2, 247)} {item_text}"),
        (2, f"{generate_passage(2, 248)} {item_text}"),
        (None, None),
        (3, item_text),
        (3, item_text),
    ]
    assert_rows_equal(
        drop_contaminated(
            documents(spark, corpus),
            create_df(spark, BENCHMARK_SCHEMA, [(1, item_text)]),
        ),
        corpus[1:3],
    )


def test_removes_matched_spans_from_original_text(spark):
    docs = documents(
        spark, [(1, "Before: WHAT is-it?  After.\n"), (2, "What, if it is"), (3, None)]
    )
    clean_df = remove_hit_spans(
        find_contamination(
            docs, create_df(spark, BENCHMARK_SCHEMA, [(1, "What is it?")])
        )
    )
    assert dict(rows(clean_df.select("doc_id", "kept_text"))) == {
        1: "Before: After.\n",
        2: "What, if it is",
        3: "",
    }


def test_empty_benchmark_keeps_all_documents_in_one_pass_without_shuffle(spark):
    clean_df = drop_contaminated(
        create_df(spark, DOCUMENTS_SCHEMA, [(1, "a text")]),
        create_df(spark, BENCHMARK_SCHEMA, []),
    )
    plan = get_final_plan(clean_df)
    assert (
        rows(clean_df) == [(1, "a text")]
        and "Exchange" not in plan
        and plan.count("ArrowEvalPython") == 1
    )
