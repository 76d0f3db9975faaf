"""Tests for the built-in corpus queries on the sample tables, against brute-force results or held-out labels."""

import hashlib
import zlib
from itertools import accumulate

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.helpers import assert_rows_equal, load, rows
from tests.llm import brute_force
from webtally.llm import queries
from webtally.llm.tokens import TOKEN, resolve_tokenizer_path


@pytest.fixture(scope="module")
def tables(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="module")
def corpus(tables):
    return sorted((row["doc_id"], row["text"]) for row in load(tables, "documents"))


def sha256(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


def tokenize_corpus(corpus, tokenizer_file: str, end_id: int) -> dict[int, np.ndarray]:
    encode = Tokenizer.from_file(resolve_tokenizer_path(tokenizer_file)).encode
    return {
        doc_id: np.array([*encode(text, add_special_tokens=False).ids, end_id], TOKEN)
        for doc_id, text in corpus
    }


def recall_by_class(predictions, data_dir: str, label_col: str) -> list[float]:
    predicted = dict(rows(predictions))
    labels = [row for row in load(data_dir, "labels") if row["doc_id"] in predicted]
    pairs = np.array([(row[label_col], predicted[row["doc_id"]]) for row in labels])
    return [np.mean(pairs[pairs[:, 0] == label, 1] == label) for label in (0, 1)]


def test_suffix_array_dedup(spark, tables, corpus):
    deduplicated = brute_force.deduplicate_byte_windows(corpus, 100)
    expected = [
        (*row, len(spans), sha256(kept_bytes))
        for *row, spans, kept_bytes in deduplicated
    ]
    assert_rows_equal(queries.suffix_array_dedup(spark, tables), expected)


def test_substring_dedup(spark, tables, corpus):
    expected = [
        (*row, sha256(kept_text.encode()))
        for *row, _, kept_text in brute_force.deduplicate_word_windows(corpus, 35)
    ]
    assert_rows_equal(queries.substring_dedup(spark, tables), expected)


def test_jaccard_components(spark, tables, corpus):
    assert_rows_equal(
        queries.jaccard_components(spark, tables),
        brute_force.similarity_components(corpus, 3, 90),
    )


def test_benchmark_contamination(spark, tables, corpus):
    items = [(row["item_id"], row["text"]) for row in load(tables, "benchmark")]
    expected = [
        (
            doc_id,
            n_words,
            n_matched,
            len(matches),
            sha256(",".join(matches).encode()),
            n_matched > 0 and 20 * n_matched >= n_words,
        )
        for doc_id, n_words, n_matched, matches in brute_force.compute_benchmark_overlap(
            corpus, items
        )
    ]
    assert any(row[-1] for row in expected)
    assert_rows_equal(queries.benchmark_contamination(spark, tables), expected)


def test_huffman_token_files(spark, tables, corpus):
    tokens_by_doc = tokenize_corpus(corpus, "word_bpe_49k.json", 2)
    offsets = accumulate(map(len, tokens_by_doc.values()), initial=0)
    expected = [
        (doc_id, offset, len(tokens), zlib.crc32(tokens))
        for (doc_id, tokens), offset in zip(tokens_by_doc.items(), offsets)
    ]
    assert_rows_equal(queries.huffman_token_files(spark, tables), expected)


def test_sequence_packing(spark, tables, corpus):
    tokens_by_doc = tokenize_corpus(corpus, "byte_bpe_50k.json", 0)
    segments = queries.sequence_packing(spark, tables).collect()
    assert all(
        zlib.crc32(tokens_by_doc[s.doc_id][s.start : s.start + s.length]) == s.ids_crc32
        for s in segments
    )
    total_tokens = sum(map(len, tokens_by_doc.values()))
    assert sum(segment.length for segment in segments) == total_tokens
    assert len({segment.sequence_id for segment in segments}) == -(
        -total_tokens // 1024
    )


def test_licence_scan(spark, tables, corpus):
    licence_by_phrase = {
        "MIT License": "MIT",
        "Apache License": "Apache-2.0",
        "GNU General": "GPL-3.0",
        "CC BY-NC": "CC-BY-NC-4.0",
    }
    licence_by_phrase["rights reserved"] = "LicenseRef-All-Rights-Reserved"
    expected = [
        (
            doc_id,
            sorted(
                licence
                for phrase, licence in licence_by_phrase.items()
                if phrase in text
            ),
        )
        for doc_id, text in corpus
    ]
    actual = queries.licence_scan(spark, tables).selectExpr(
        "doc_id", "sort_array(array_distinct(licences.licence))"
    )
    assert_rows_equal(actual, expected)


def test_quality_rule_verdicts(spark, tables, corpus):
    actual = queries.quality_rule_verdicts(spark, tables)
    counts = [
        (doc_id, *brute_force.compute_text_statistics(text)) for doc_id, text in corpus
    ]
    assert_rows_equal(
        actual.select(actual.columns[:7]),
        [(*row, row[1] < 50 or 2 * row[5] > row[1]) for row in counts],
    )
    assert (
        min(
            recall_by_class(
                actual.filter("NOT base_failed").select("doc_id", "kept"),
                tables,
                "quality",
            )
        )
        > 0.98
    )


def test_quality_scores_match_held_out_labels(spark, data_dir):
    low_quality_recall, clean_recall = recall_by_class(
        queries.quality_scores(spark, data_dir).select("doc_id", "kept"),
        data_dir,
        "quality",
    )
    assert low_quality_recall > 0.98 and clean_recall > 0.995


def test_toxicity_scores_on_held_out_documents(spark, data_root):
    data_dir = f"{data_root}/sf0.1"
    scored = rows(queries.toxicity_scores(spark, data_dir))
    assert all(
        is_held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        for doc_id, is_held_out, _, _ in scored
    )
    held_out = [
        (doc_id, predicted)
        for doc_id, is_held_out, _, predicted in scored
        if is_held_out
    ]
    non_toxic_recall, toxic_recall = recall_by_class(held_out, data_dir, "toxic")
    assert non_toxic_recall > 0.99 and toxic_recall > 0.85
    # Some corrupted documents are labelled toxic but no longer contain the toxic words.
    clean_ids = {row["doc_id"] for row in load(data_dir, "labels") if row["quality"]}
    assert (
        recall_by_class(
            [row for row in held_out if row[0] in clean_ids], data_dir, "toxic"
        )[1]
        > 0.9
    )
