"""Tests for every operator on empty input and on input whose extra columns collide with internal column names."""

import pickle
import re
from pathlib import Path

import pytest
from pyspark import SparkContext
from pyspark.sql.functions import lit

from tests.helpers import assert_rows_equal, create_df, rows
from tests.llm.corpora import documents, make_edge_case_documents, generate_prose
from webtally import llm
from webtally.llm.decontamination import find_contamination
from webtally.llm.jaccard_join import similarity_components
from webtally.llm.licences import scan_licences
from webtally.llm.packing import pack_documents
from webtally.llm.quality_classifier import QualityClassifier
from webtally.llm.quality_rules import assess_quality
from webtally.llm.substring_dedup import remove_repeated_words
from webtally.llm.suffix_dedup import remove_repeated_bytes
from webtally.llm.token_files import TokenFiles
from webtally.llm.tokens import resolve_tokenizer_path
from webtally.llm.toxicity import fit_toxicity, score_toxicity
from webtally.runtime import create_scratch_folder


def through_token_files(docs):
    files = TokenFiles(
        docs.sparkSession, create_scratch_folder(docs.sparkSession, "test")
    )
    files.write(docs, resolve_tokenizer_path("word_bpe_49k.json"), 2)
    return files.read()


def contamination(docs):
    return find_contamination(
        docs,
        create_df(
            docs.sparkSession, "item_id long, text string", [(1, generate_prose(1, 20))]
        ),
    )


def toxicity(docs):
    labels = create_df(docs.sparkSession, "doc_id long, toxic int", [(1, 1), (2, 0)])
    return score_toxicity(docs, fit_toxicity(docs, labels))


OPERATORS = {
    "suffix_dedup": remove_repeated_bytes,
    "substring_dedup": remove_repeated_words,
    "jaccard_join": similarity_components,
    "licences": scan_licences,
    "quality_rules": assess_quality,
    "quality_classifier": lambda docs: QualityClassifier.fit(docs).score(docs),
    "toxicity": toxicity,
    "decontamination": contamination,
    "packing": lambda docs: pack_documents(
        docs, resolve_tokenizer_path("byte_bpe_50k.json"), 0
    ),
    "token_files": through_token_files,
}
CORPUS = [
    *[(1, generate_prose(1, 80))] * 2,
    (2, generate_prose(1, 70)),
    (None, generate_prose(2, 60)),
    (None, None),
    *make_edge_case_documents(9),
]


@pytest.fixture(autouse=True)
def executors_without_the_package(monkeypatch):
    """Fail on any broadcast value that requires this package to be installed on the executors to unpickle."""
    original_broadcast = SparkContext.broadcast

    def checked_broadcast(sc, value):
        assert b"webtally" not in pickle.dumps(value)
        return original_broadcast(sc, value)

    monkeypatch.setattr(SparkContext, "broadcast", checked_broadcast)


def with_conflicting_columns(docs):
    """Add a column for every quoted name in the package source, plus columns whose names need escaping."""
    source = "".join(
        path.read_text() for path in Path(llm.__file__).parent.glob("*.py")
    )
    names = {
        *re.findall(r'"([a-z_]+)"', source),
        "n_removed",
        "kept_text",
        "a.b",
        "odd `name`",
    } - {"doc_id", "text"}
    return docs.select("*", *[lit("other").alias(name) for name in sorted(names)])


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_input_returns_empty_result(spark, name):
    assert rows(OPERATORS[name](documents(spark, []))) == []


@pytest.mark.parametrize("name", OPERATORS)
def test_conflicting_columns_do_not_affect_result(spark, name):
    docs = documents(spark, CORPUS)
    baseline = OPERATORS[name](docs)
    actual = OPERATORS[name](with_conflicting_columns(docs))
    assert_rows_equal(actual.select(baseline.columns), baseline)
    assert len(set(actual.columns)) == len(actual.columns)
    if "text" in baseline.columns:
        assert set(actual.columns) >= set(with_conflicting_columns(docs).columns)
        assert {
            value for row in rows(actual.drop(*baseline.columns)) for value in row
        } == {"other"}
