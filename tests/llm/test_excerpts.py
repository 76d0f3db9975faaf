"""Tests for executor-side passage matching on small, highly repetitive corpora with random batch boundaries."""

import random
from collections import Counter
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest

from tests.llm import brute_force
from webtally.llm import excerpts
from webtally.llm.substring_dedup import BlockMatcher
from webtally.llm.suffix_dedup import SuffixMatcher

IS_COMMON = SimpleNamespace(value=np.random.default_rng(0).random(1 << 22) < 0.5)


def step(transform, records: list[dict], rng: random.Random) -> list[dict]:
    batches = (
        pa.Table.from_pylist(records).to_batches(rng.choice([1, 2, 5, 1000]))
        if records
        else []
    )
    return [
        record
        for columns in transform(batches)
        for record in pa.record_batch(columns).to_pylist()
    ]


def find_spans(matcher, texts: list[str], rng: random.Random) -> list[list[dict]]:
    docs = [
        {"id": doc_id, "variant": 0, "text": text} for doc_id, text in enumerate(texts)
    ]
    runs = step(
        lambda batches: excerpts._find_probe_runs(matcher, IS_COMMON, batches),
        docs,
        rng,
    )
    anchor_counts = Counter(
        run["anchor"] for run in runs for _ in range(1 + run["recurs"])
    )
    is_hot = {
        anchor: rng.random() < 0.3
        for anchor, count in anchor_counts.items()
        if count > 1
    }
    for run in (run for run in runs if run["anchor"] in is_hot):
        shared_run = {name: run[name] for name in ("anchor", "start", "probes")} | {
            "hot": is_hot[run["anchor"]]
        }
        docs[run["id"]].setdefault("runs", []).append(shared_run)

    docs_with_runs = [
        doc for doc in docs for _ in range(rng.choice([1, 1, 2])) if "runs" in doc
    ]
    excerpt_rows = step(
        lambda batches: excerpts._extract_excerpts(matcher, batches),
        docs_with_runs,
        rng,
    )
    excerpt_rows.sort(key=lambda excerpt: [excerpt[name] for name in excerpts._ORDER])
    positions_by_doc = [set() for _ in texts]
    for span in step(
        lambda batches: excerpts._match_excerpts(matcher, batches), excerpt_rows, rng
    ):
        positions_by_doc[span["id"]].update(
            range(span["start"], span["start"] + span["length"])
        )
    return [brute_force.spans(positions) for positions in positions_by_doc]


@pytest.mark.parametrize("max_run", [3, 1024])
@pytest.mark.parametrize("by_words", [False, True])
def test_spans_match_brute_force(monkeypatch, by_words, max_run):
    monkeypatch.setattr(excerpts, "_MAX_RUN", max_run)
    for seed in range(80):
        rng = random.Random(seed)
        motifs = ["".join(rng.choices("abc", k=rng.randint(1, 9))) for _ in range(4)]
        texts = [
            "".join(rng.choices(motifs, k=rng.randrange(9)))
            for _ in range(rng.randint(1, 5))
        ]
        if by_words:
            texts, matcher = [" ".join(text) for text in texts], BlockMatcher(
                rng.randint(1, 16)
            )
            expected = brute_force.deduplicate_word_windows(
                enumerate(texts), matcher.window
            )
        else:
            matcher = SuffixMatcher(rng.randint(8, 20), bucket_size=64)
            expected = brute_force.deduplicate_byte_windows(
                enumerate(texts), matcher.window
            )
        assert find_spans(matcher, texts, rng) == [
            spans for *_, spans, _ in expected
        ], seed
