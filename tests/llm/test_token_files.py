"""Tests for Huffman coding and compressed token files."""

from itertools import accumulate, product

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from tests.helpers import assert_rows_equal, rows
from tests.llm.corpora import documents, make_edge_case_documents, generate_prose
from webtally.llm.huffman import HuffmanCode, compute_code_lengths
from webtally.llm.token_files import TokenFiles
from webtally.llm.tokens import TOKEN, resolve_tokenizer_path

CORPUS = [(i * 7 % 100 - 20, generate_prose(i, 1 + i * 37 % 300)) for i in range(100)]
CORPUS += [
    *make_edge_case_documents(900),
    (500, generate_prose(1, 100_000)),
    (600, "twice"),
    (600, "twice"),
    (None, "No id."),
]


@pytest.fixture(scope="module")
def path():
    return resolve_tokenizer_path("word_bpe_49k.json")


@settings(deadline=None)
@given(st.lists(st.integers(1, 10**6), min_size=1, max_size=6), st.integers(3, 4))
def test_code_lengths_are_optimal_within_max_bits(counts, max_bits):
    def satisfies_kraft_inequality(lengths) -> bool:
        return sum(0.5**length for length in lengths) <= 1

    code_lengths = compute_code_lengths(np.array(counts), max_bits)
    candidates = filter(
        satisfies_kraft_inequality, product(range(1, max_bits + 1), repeat=len(counts))
    )
    assert (
        satisfies_kraft_inequality(code_lengths)
        and 1 <= code_lengths.min() <= code_lengths.max() <= max_bits
    )
    assert code_lengths @ counts == (np.array(list(candidates)) @ counts).min()


def test_raises_when_max_bits_is_too_small():
    with pytest.raises(ValueError, match="room for 9 codes"):
        compute_code_lengths(np.ones(9, np.int64), 3)


def test_codes_are_canonical():
    code = HuffmanCode(np.array([9, 5, 7, 2]), np.array([3, 1, 3, 2]))
    payload, checkpoints = code.encode(np.array([5, 2, 7, 9]), interval=2)
    assert payload == bytes([0b0_10_110_11, 0b1_0000000]) and checkpoints.tolist() == [
        0,
        3,
    ]


@settings(deadline=None)
@given(
    st.lists(st.integers(0, 39), min_size=1, max_size=300),
    st.sampled_from([6, 11, 20]),
    st.integers(1, 50),
)
def test_encode_decode_round_trip(symbols, max_bits, interval):
    code = HuffmanCode(
        np.arange(40), compute_code_lengths(2 ** np.arange(40), max_bits)
    )
    payload, checkpoints = code.encode(np.array(symbols), interval)
    assert (
        code.decode(payload, checkpoints, interval)[: len(symbols)].tolist() == symbols
    )


def test_files_round_trip_documents_and_support_range_reads(
    spark, many_tasks, folder, path
):
    files = TokenFiles(spark, folder)
    files.write(
        documents(spark, CORPUS),
        path,
        end_id=2,
        max_bits=12,
        block_tokens=2000,
        interval=50,
    )

    sorted_corpus = sorted(CORPUS, key=lambda row: (row[0] is None, row[0]))
    encode = Tokenizer.from_file(path).encode
    tokens_by_doc = [
        np.array([*encode(text or "", add_special_tokens=False).ids, 2], TOKEN)
        for _, text in sorted_corpus
    ]
    docs_with_offsets = zip(
        sorted_corpus, accumulate(map(len, tokens_by_doc), initial=0), tokens_by_doc
    )
    assert_rows_equal(
        files.read(),
        [
            (doc_id, start, len(tokens), tokens.tobytes())
            for (doc_id, _), start, tokens in docs_with_offsets
        ],
    )

    stream = np.concatenate(tokens_by_doc)
    for start, stop in [
        (0, 1),
        (49, 51),
        (1234, 30_001),
        (len(stream) - 3, len(stream) + 9),
        (70, 70),
    ]:
        assert (
            b"".join(chunk for _, chunk in sorted(rows(files.read_range(start, stop))))
            == stream[start:stop].tobytes()
        )

    blocks = pq.read_table(f"{folder}/blocks").to_pydict()
    assert (
        blocks["start"] == [0, *blocks["stop"][:-1]] and len(set(blocks["shard"])) > 1
    )
    assert 8 * sum(map(len, blocks["payload"])) < 9 * len(stream)
    assert max(pq.read_table(f"{folder}/code")["bits"].to_pylist()) == 12


@pytest.mark.parametrize("corpus", [[], [(1, None), (2, "")]])
def test_empty_or_single_symbol_corpus_round_trips_and_rejects_overwrite(
    spark, folder, path, corpus
):
    files = TokenFiles(spark, folder)
    files.write(documents(spark, corpus), path, end_id=2)
    with pytest.raises(AnalysisException, match="already exists"):
        files.write(documents(spark, [(9, "other")]), path, end_id=2)
    assert_rows_equal(
        files.read(), [(doc_id, doc_id - 1, 1, b"\2\0\0\0") for doc_id, _ in corpus]
    )
