"""Tests for suffix sorting and byte-level substring deduplication."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.helpers import assert_rows_equal, rows
from tests.llm import brute_force
from tests.llm.corpora import (
    generate_overlapping_documents,
    documents,
    make_edge_case_documents,
    generate_passage,
)
from webtally.llm.suffix_dedup import (
    DIFFERENCE_COVER,
    PERIOD,
    SuffixSorter,
    remove_repeated_bytes,
)
from webtally.llm.texts import Texts

COLUMNS = ("doc_id", "n_bytes", "n_removed", "removed_spans", "kept_bytes")

periods = st.sampled_from([b"a", b"ab", b"\0", b"\xffb", b"abc"])
repetitive = st.lists(st.tuples(periods, st.integers(1, 70)), min_size=1)


def test_difference_cover_generates_all_residues():
    assert {
        (a - b) % PERIOD for a in DIFFERENCE_COVER for b in DIFFERENCE_COVER
    } == set(range(PERIOD))


@settings(max_examples=150, deadline=None)
@given(repetitive, st.sampled_from([8, 33, 100, 2000]), st.sampled_from([64, 5000]))
def test_concatenated_buckets_form_suffix_array(runs, depth, bucket_size):
    raw = b"".join(pattern * count for pattern, count in runs)
    buckets = list(
        SuffixSorter(Texts.of(pa.array([raw])), depth).buckets(
            np.arange(len(raw)), bucket_size
        )
    )
    suffix_array, is_new_prefix = (
        np.concatenate(arrays).tolist() for arrays in zip(*buckets)
    )
    prefixes = [
        raw[start : start + depth].ljust(depth, b"\0") for start in suffix_array
    ]
    assert sorted(suffix_array) == list(range(len(raw))) and prefixes == sorted(
        prefixes
    )
    assert is_new_prefix == [
        previous != prefix for previous, prefix in zip([None, *prefixes], prefixes)
    ]


@pytest.mark.parametrize(
    "min_bytes, hot_bytes", [(100, 1 << 20), (100, 900), (100, 0), (8, 300), (41, 2000)]
)
def test_dedup_matches_brute_force(spark, many_tasks, min_bytes, hot_bytes):
    corpus = generate_overlapping_documents(min_bytes, 120) + make_edge_case_documents(
        9000
    )
    result = remove_repeated_bytes(
        documents(spark, corpus), min_bytes, bucket_size=2000, hot_bytes=hot_bytes
    )
    assert_rows_equal(
        result.select(*COLUMNS), brute_force.deduplicate_byte_windows(corpus, min_bytes)
    )


def test_duplicate_must_reach_min_length_within_one_document(spark):
    text = generate_passage(1, 60).encode("ascii", "ignore").decode()
    corpus = [
        (1, text[:150]),
        (2, text[150:300]),
        (3, f"#{text[:99]}#"),
        (4, f"+{text[:100]}+"),
        (5, text[100:200]),
    ]
    result = remove_repeated_bytes(documents(spark, corpus))
    assert dict(rows(result.select("doc_id", "n_removed"))) == {
        1: 0,
        2: 0,
        3: 0,
        4: 100,
        5: 0,
    }


def test_detects_duplicates_at_end_of_long_documents(spark):
    long_text = generate_passage(1, 300_000)
    suffix = generate_passage(2, 40)
    corpus = [(1, f"{long_text} {suffix}"), (2, suffix), (3, "z" * 2_000_000)]
    result = remove_repeated_bytes(documents(spark, corpus))
    assert dict(rows(result.select("doc_id", "n_removed"))) == {
        1: 0,
        2: len(suffix.encode()),
        3: 1_999_999,
    }


@pytest.mark.parametrize("hot_bytes", [1 << 20, 1 << 30])
def test_keeps_only_first_of_many_duplicates(spark, hot_bytes):
    duplicates = spark.range(30_000).selectExpr(
        "id AS doc_id", f"'{generate_passage(3, 20)}' AS text"
    )
    result = remove_repeated_bytes(duplicates, hot_bytes=hot_bytes)
    assert rows(result.filter("n_removed < n_bytes").select("doc_id", "n_removed")) == [
        (0, 0)
    ]


def test_duplicate_rows_count_as_one_document_and_null_ids_sort_last(spark):
    text = generate_passage(4, 30)
    other_text = generate_passage(5, 30)
    result = remove_repeated_bytes(
        documents(spark, [(7, text), (7, text), (None, text), (7, other_text)])
    )
    expected = [
        (7, text, 0),
        (7, text, 0),
        (None, text, len(text.encode())),
        (7, other_text, 0),
    ]
    assert_rows_equal(result.select("doc_id", "text", "n_removed"), expected)
