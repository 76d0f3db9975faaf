"""Tests for the Jaccard similarity join and connected components."""

import random

import pytest
from pyspark.sql.functions import collect_list, create_map, lit, sort_array

from tests.helpers import assert_rows_equal, create_df, rows
from tests.llm import brute_force
from tests.llm.corpora import (
    documents,
    make_edge_case_documents,
    generate_passage,
    words,
)
from webtally.llm import jaccard_join
from webtally.llm.components import find_linked_components
from webtally.llm.jaccard_join import (
    drop_near_duplicates,
    find_similar_sets,
    similarity_components,
)
from webtally.runtime import Workspace


def generate_near_duplicates(seed: int) -> list[tuple[int, str | None]]:
    """Generate documents by applying small edits to earlier ones, so that many pairs lie near any threshold."""
    rng = random.Random(seed)
    texts = [
        words(i, length) for i, length in enumerate((1, 2, 4, 12, 30, 64, 70, 130))
    ]
    while len(texts) < 220:
        text = list(rng.choice(texts))
        for _ in range(rng.randrange(3)):
            position = rng.randint(0, len(text))
            text[position : position + rng.randrange(3)] = words(
                rng.randrange(30), rng.randrange(3)
            )
        texts.append([word.title() for word in text] if rng.random() < 0.1 else text)
    duplicated_edge_cases = make_edge_case_documents(9000) + make_edge_case_documents(
        9100
    )
    return [
        *zip(rng.sample(range(-50, 900), len(texts)), map(" ".join, texts)),
        *duplicated_edge_cases,
    ]


@pytest.mark.parametrize(
    "size, percent, fragments", [(3, 90, 8), (5, 80, 3), (1, 35, 1)]
)
def test_components_match_brute_force(spark, many_tasks, size, percent, fragments):
    corpus = generate_near_duplicates(size)
    actual = similarity_components(documents(spark, corpus), size, percent, fragments)
    assert_rows_equal(actual, brute_force.similarity_components(corpus, size, percent))


def test_finds_all_similar_pairs_of_distinct_sets(spark):
    corpus, set_ids = generate_near_duplicates(7), {}
    sets = {doc_id: frozenset(brute_force.shingles(text, 3)) for doc_id, text in corpus}
    members = [
        (doc_id, set_ids.setdefault(sets[doc_id], doc_id) if sets[doc_id] else None)
        for doc_id in sorted(sets)
    ]
    links, actual_members = find_similar_sets(documents(spark, corpus), 3, 80)
    representatives = [row for row in corpus if row[0] in set_ids.values()]
    assert_rows_equal(
        links.select("left_id", "right_id", "overlap"),
        brute_force.find_similar_pairs(representatives, 3, 80),
    )
    assert_rows_equal(actual_members, members)


def test_large_near_duplicate_cluster_needs_few_comparisons(spark, monkeypatch):
    pair_counts = []
    original_links = jaccard_join._JaccardJoin.links

    def counting_links(join, pairs):
        pair_counts.append(pairs.count())
        return original_links(join, pairs)

    monkeypatch.setattr(jaccard_join._JaccardJoin, "links", counting_links)
    base = words(1, 150)
    near_duplicates = [
        (n, " ".join([*base[: n % 150], f"own{n}", *base[n % 150 + 1 :]]))
        for n in range(4000)
    ]
    assert rows(
        similarity_components(documents(spark, near_duplicates), 3, 90)
        .select("component_id")
        .distinct()
    ) == [(0,)]
    assert sum(pair_counts) < 10 * len(near_duplicates)


def test_large_cluster_below_threshold_avoids_pairwise_comparison(spark):
    docs = spark.range(150_000).selectExpr(
        "id AS doc_id", f"concat('{generate_passage(1, 22)} a', id, ' b', id) AS text"
    )
    assert similarity_components(docs, 3, 90).filter("component_id <> doc_id").isEmpty()


def test_dedup_keeps_one_row_per_component_and_preserves_columns(spark):
    long_text = generate_passage(1, 200_000)
    short_text = generate_passage(2, 30)
    corpus = [
        (5, long_text),
        (4, f"{long_text} more"),
        (3, f"{long_text[:900_000]} {generate_passage(3, 100_000)}"),
    ]
    corpus += [
        (8, short_text),
        (8, short_text),
        (None, short_text),
        (8, "same id"),
        (9, None),
        (9, None),
        (10, ""),
        (None, "alone"),
    ]
    docs = documents(spark, corpus).withColumns(
        {"row": lit("r"), "id": lit(1), "lot": create_map()}
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert_rows_equal(
        deduplicated.select("doc_id", "text"),
        [corpus[i] for i in (1, 2, 3, 6, 7, 9, 10)],
    )


@pytest.mark.parametrize("task_links", [1000, 25])
def test_merges_chain_and_star_components_across_tasks(spark, task_links):
    nodes = random.Random(1).sample(range(1000), 160)
    edges = [
        *zip(nodes[:99], nodes[1:100]),
        *((nodes[100], leaf) for leaf in nodes[101:158]),
        tuple(nodes[158:]),
    ]
    with Workspace(spark, "test") as workspace:
        components = find_linked_components(
            create_df(spark, "a long, b long", edges), workspace, task_links
        )
        groups = rows(
            components.groupBy("component").agg(sort_array(collect_list("node")))
        )
    assert sorted(group for _, group in groups) == sorted(
        map(sorted, (nodes[:100], nodes[100:158], nodes[158:]))
    )
    assert all(component in group for component, group in groups)
