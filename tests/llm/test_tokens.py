"""Tests that word-by-word encoding matches the tokenizer's output on full texts."""

from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer
from tokenizers.models import BPE

from tests.llm.corpora import EDGE_CASE_TEXTS, generate_prose
from webtally.llm import tokens
from webtally.llm.texts import Texts
from webtally.llm.tokens import Encoder, resolve_tokenizer_path

TOKENIZER_FILES = ["byte_bpe_50k.json", "word_bpe_49k.json"]
EDGE_CASE_CHARS = (
    " \n\t\r\x0b\x1c\x85\xa0\u2003\u2028\u3000\ufeff\u0301\0aZé7.,'Σİ日\U0001f600"
)
TEXT_FRAGMENTS = [*EDGE_CASE_CHARS, "  ", "'s", "the", " word", "<|endoftext|>"]


@cache
def loaded(name: str) -> tuple[Encoder, Tokenizer]:
    tokenizer_json = Path(resolve_tokenizer_path(name)).read_text(encoding="utf-8")
    return Encoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)


def assert_same_ids(encoder: Encoder, tokenizer: Tokenizer, texts) -> None:
    token_ids, lengths = encoder.encode(Texts.of(pa.array(texts, pa.string())))
    actual = [chunk.tolist() for chunk in np.split(token_ids, np.cumsum(lengths))[:-1]]
    assert actual == [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


@pytest.mark.parametrize("name", TOKENIZER_FILES)
@settings(max_examples=400, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS) | st.just(" "), max_size=25).map(
            "".join
        )
        | st.text(),
        max_size=5,
    )
)
def test_encoder_matches_tokenizer_on_arbitrary_text(name, texts):
    assert_same_ids(*loaded(name), texts)


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_cache_eviction_does_not_affect_token_ids(monkeypatch, name):
    monkeypatch.setattr(tokens, "_WORD_SLOTS", 16)
    monkeypatch.setattr(tokens, "_MAX_IDS", 6000)
    tokenizer = loaded(name)[1]
    encoder = Encoder(tokenizer.to_str())
    for seed in range(6):
        assert_same_ids(
            encoder, tokenizer, [generate_prose(seed, 300), *EDGE_CASE_TEXTS]
        )


def test_falls_back_to_full_text_when_tokenizer_merges_across_spaces():
    tokenizer = Tokenizer(
        BPE({"f": 0, " ": 1, "t": 2, "f ": 3, "?": 4}, [("f", " ")], unk_token="?")
    )
    assert_same_ids(
        Encoder(tokenizer.to_str()), tokenizer, ["of the", None, "", "f f t"]
    )
