"""Tests for licence detection. The licence notices in these documents are synthetic test data."""

from itertools import combinations, pairwise

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.helpers import assert_rows_equal, rows
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_prose
from webtally.llm.licence_templates import TEMPLATES, LicenceTemplate
from webtally.llm.licences import TemplateMatcher, scan_licences
from webtally.llm.texts import Texts

letter_lists = st.lists(st.sampled_from("bcdefg"), max_size=14)


def scan(
    texts: list[str], templates=TEMPLATES, threshold_percent: int = 85
) -> list[list[dict]]:
    return (
        TemplateMatcher(templates, threshold_percent)
        .scan(Texts.of(pa.array(texts)))
        .to_pylist()
    )


def test_each_template_matches_only_its_own_licence():
    results = scan(
        [
            f"{generate_prose(seed, 30)} {template.text} {generate_prose(1, 9)}"
            for seed, template in enumerate(TEMPLATES)
        ]
    )
    for template, matches in zip(TEMPLATES, results, strict=True):
        assert [(match["licence"], match["dice"]) for match in matches] == [
            (template.licence, 1)
        ]


@settings(max_examples=500, deadline=None)
@given(
    st.lists(letter_lists, max_size=4), letter_lists, st.sampled_from([30, 60, 85, 100])
)
def test_size_pruning_preserves_best_match(templates, words, threshold_percent):
    passage_bigrams = [
        set(pairwise(words[start:stop]))
        for start, stop in combinations(range(len(words) + 1), 2)
    ]
    pairs = [
        (bigrams, set(pairwise(template)))
        for bigrams in passage_bigrams
        for template in templates
    ]
    scores = [(2 * len(a & b), len(a) + len(b)) for a, b in pairs if a & b]
    expected = sorted(
        num / denom for num, denom in scores if 100 * num >= threshold_percent * denom
    )[-1:]
    [matches] = scan(
        [" ".join(words)],
        [LicenceTemplate("X", "copyleft", " ".join(text)) for text in templates],
        threshold_percent,
    )
    assert [match["dice"] for match in matches[:1]] == pytest.approx(expected)


def test_tolerates_comment_markers_typography_and_small_edits():
    mit_text = max(
        (template.text for template in TEMPLATES if template.licence == "MIT"), key=len
    )
    edited = (
        mit_text.replace("\n", "\n * ")
        .replace('"Software"', "“Work”")
        .replace("any person", "anyone")
    )
    text = f"/* © Exämple\n * {edited.upper()}\n */ int main;"
    [[match]] = scan([text])
    passage = text.encode()[match["start"] : match["stop"]].decode()
    assert match["licence"] == "MIT" and 0.9 < match["dice"] < 1
    assert passage.startswith("PERMISSION IS") and passage.endswith("OF THE SOFTWARE")


def test_reports_all_licences_and_strictest_terms_per_document(spark):
    corpus = [
        (
            1,
            "Distributed under the MIT licence. Pictures: licensed under CC BY-NC-SA 4.0.",
        ),
        (
            2,
            f"{generate_prose(1, 200_000)}\nThis work is licensed under the GNU General Public License, version 3.",
        ),
        (None, "ALL RIGHTS\nRESERVED"),
        (4, "She read about the MIT License, and reserved all rights under the law."),
        (5, "All rights"),
        (5, "reserved"),
        *enumerate(EDGE_CASE_TEXTS, 10),
    ]
    actual = scan_licences(documents(spark, corpus, 1)).select(
        "doc_id", "licences.licence", "terms"
    )
    expected = [
        (1, ["CC-BY-NC-SA-4.0", "MIT"], "restricted"),
        (2, ["GPL-3.0"], "copyleft"),
    ]
    expected += [(None, ["LicenseRef-All-Rights-Reserved"], "restricted")]
    assert_rows_equal(
        actual, expected + [(doc_id, [], None) for doc_id, _ in corpus[3:]]
    )


def test_empty_template_list_returns_no_matches(spark):
    assert rows(
        scan_licences(documents(spark, [(1, "All rights reserved.")]), []).select(
            "licences"
        )
    ) == [([],)]
