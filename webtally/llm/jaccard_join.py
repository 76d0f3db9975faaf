"""Exact Jaccard similarity self-join of shingle sets using vertical partitioning (Rong et al., 2017).

The global shingle order is partitioned into fragments, which splits each set into segments. The overlap of two sets
is counted per fragment and summed per pair. Candidate pairs are pruned by filters with no false negatives:

- Deduplication: identical sets are collapsed into one *node*.
- Prefix and size filters: similar sets share a prefix shingle, whose position bounds their sizes (Xiao et al., 2008).
- Bitmap filter: the Hamming distance of two parity bitmaps is a lower bound on the size of the symmetric difference.

Connected components don't require every edge. Each set is first compared with the most central set for each of its
prefix shingles, which clusters near-duplicates in linear work. Only cross-component pairs then remain to be checked.
"""

import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_sort,
    arrow_udf,
    coalesce,
    col,
    explode,
    expr,
    least,
    monotonically_increasing_id,
    posexplode,
    size,
    struct,
    xxhash64,
)

from webtally.llm.arrays import list_array, lengths_to_row_indices, run_start_mask
from webtally.llm.components import find_linked_components
from webtally.llm.documents import KEY, document_key, chunk_batches, map_batches
from webtally.llm.shared import BroadcastResource
from webtally.llm.shingles import ShingleOrder, compute_shingle_sets
from webtally.llm.texts import Texts
from webtally.operators.groups import lookup, top_n_per_group
from webtally.runtime import Workspace, materialize, shuffle_cleanup

_PROFILES_SCHEMA = "doc_id long, id long, variant long, size long, digest binary, prefix array<long>, parity binary"
_SEGMENTS_SCHEMA = "node long, fragment int, shingles array<long>"


def similarity_components(
    docs: DataFrame, shingle_words: int = 5, min_percent: int = 80, fragments: int = 8
) -> DataFrame:
    """Group documents into connected components, linking pairs where `100 * intersection >= min_percent * union`.

    Each document is represented by its set of word shingles. Words are split on ASCII whitespace and A-Z is
    lowercased; a text with fewer than `shingle_words` words forms a single shingle. Shingles are compared by 64-bit
    hash. Returns `doc_id`, `n_shingles` and `component_id` (the minimum id in the component) for every input row.

    A text that is null or has no words has an empty set and matches nothing; long texts are not truncated. Duplicate
    rows each get a result, and null ids sort last within a component. Empty input returns an empty result. Other
    columns are ignored, regardless of their names.
    """
    return _compute_components(docs, shingle_words, min_percent, fragments).select(
        "doc_id", "n_shingles", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, min_percent: int = 80, fragments: int = 8
) -> DataFrame:
    """Keep the first document of each `similarity_components` group, with all columns. Duplicate rows are kept once."""
    first_keys = (
        _compute_components(docs, shingle_words, min_percent, fragments)
        .filter("is_first")
        .select(*KEY)
        .distinct()
    )
    rows = docs.select(*document_key(), struct("*").alias("row"))
    rows = rows.withColumn("lot", xxhash64(col("row").cast("string")))
    return (
        top_n_per_group(rows, KEY, [col("lot")], 1, "rank")
        .join(first_keys, list(KEY), "left_semi")
        .select("row.*")
    )


def find_similar_sets(
    docs: DataFrame, shingle_words: int = 5, min_percent: int = 80, fragments: int = 8
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct sets, as defined in `similarity_components`, and the members of each set.

    A set is identified by its minimum document id. Pairs have `left_id`, `right_id`, `overlap` and `jaccard`; members
    have `doc_id` and `set_id`, which is null for an empty set. Identical sets share a `set_id`, whereas
    near-duplicates are listed pairwise.
    """
    with Workspace(docs.sparkSession, "jaccard") as workspace, shuffle_cleanup(
        docs.sparkSession
    ):
        join = _JaccardJoin(docs, shingle_words, min_percent, fragments, workspace)
        edges = join.links(
            join.pairs_across(
                join.members.selectExpr("node", "node AS component").limit(0)
            )
        )
        set_ids = (
            join.members.filter("size > 0")
            .groupBy("node")
            .agg(F.min("doc_id").alias("set_id"))
        )
        set_pairs = _join_pair_attributes(edges, set_ids).select(
            least("a_set_id", "b_set_id").alias("left_id"),
            array_sort(array("a_set_id", "b_set_id"))[1].alias("right_id"),
            "overlap",
            (col("overlap") / (col("sizes") - col("overlap"))).alias("jaccard"),
        )
        return materialize(set_pairs), materialize(
            lookup(join.members, set_ids, ["node"]).select("doc_id", "set_id")
        )


def _compute_components(
    docs: DataFrame, shingle_words: int, min_percent: int, fragments: int
) -> DataFrame:
    with Workspace(docs.sparkSession, "jaccard") as workspace, shuffle_cleanup(
        docs.sparkSession
    ):
        join = _JaccardJoin(docs, shingle_words, min_percent, fragments, workspace)
        central_edges = join.links(join.central_pairs())
        initial_components = workspace.store(
            find_linked_components(central_edges, workspace)
        )
        components = find_linked_components(
            central_edges.union(join.links(join.pairs_across(initial_components))),
            workspace,
        )
        members = _with_component(join.members, components)
        first_docs = members.groupBy("component").agg(
            F.min(struct(*KEY, "doc_id")).alias("first")
        )
        return materialize(
            lookup(members, first_docs, ["component"]).select(
                "doc_id",
                *KEY,
                col("size").alias("n_shingles"),
                col("first.doc_id").alias("component_id"),
                expr("id = first.id AND variant = first.variant").alias("is_first"),
            )
        )


class _JaccardJoin:
    """The intermediate tables and stages of one similarity join. A pair is a row of nodes `a` < `b`."""

    def __init__(
        self,
        docs: DataFrame,
        shingle_words: int,
        min_percent: int,
        fragments: int,
        workspace: Workspace,
    ):
        if shingle_words < 1 or fragments < 1 or not 0 < min_percent <= 100:
            raise ValueError(
                "shingle_words and fragments must be positive, and min_percent from 1 to 100"
            )
        self._words = shingle_words
        self._percent = min_percent
        self._store = workspace.store
        self._texts = docs.select("doc_id", *document_key(), col("text").cast("string"))
        order = ShingleOrder.of(self._texts, shingle_words, fragments)
        self._order = BroadcastResource(
            docs.sparkSession, ShingleOrder, order.rank_of_cell, order.fragment_of_rank
        )

        profiles = map_batches(
            self._texts,
            partial(_build_profiles, self._order, shingle_words, min_percent),
            _PROFILES_SCHEMA,
        )
        self._profiles = self._store(
            profiles.withColumn("node", monotonically_increasing_id())
        )
        distinct_sets = top_n_per_group(
            self._profiles.filter("size > 0"), ["digest"], [col("node")], 1, "rank"
        )
        members = lookup(
            self._profiles,
            distinct_sets.select("digest", col("node").alias("set")),
            ["digest"],
        )
        self.members = members.select(
            "doc_id", *KEY, "size", coalesce("set", "node").alias("node")
        )
        self._postings = self._store(self._shared_postings(distinct_sets))

    def _shared_postings(self, sets: DataFrame) -> DataFrame:
        """Build an inverted index of the prefix shingles that occur in more than one set.

        `reach` is the maximum size of a matching set if this shingle is the first one the two sets share.
        """
        max_match_size = expr(
            f"(size - position) * {100 + self._percent} DIV {self._percent} - size"
        )
        postings = sets.select(
            "node", "size", posexplode("prefix").alias("position", "shingle")
        )
        postings = postings.select(
            "shingle", "node", "size", max_match_size.alias("reach")
        )
        shared_shingles = (
            postings.groupBy("shingle").count().filter("count > 1").select("shingle")
        )
        return lookup(postings, shared_shingles, ["shingle"], "left_semi")

    def central_pairs(self) -> DataFrame:
        """For each shingle, pair every set with the central set: the one with the lowest fraction of rarer shingles."""
        most_central = F.max(
            struct(col("reach") / col("size"), "node", "size", "reach")
        )
        centres = self._postings.groupBy("shingle").agg(most_central.alias("other"))
        return _distinct_pairs(lookup(self._postings, centres, ["shingle"], "inner"))

    def pairs_across(self, components: DataFrame) -> DataFrame:
        """Return all cross-component candidate pairs, pruning whole components first.

        The smaller set of a similar pair must have `reach >= size`. Sets that all fall just below the threshold fail
        this check, so they are never joined to each other, no matter how many share a shingle.
        """
        postings = _with_component(self._postings, components)
        smaller = postings.filter("reach >= size")
        bounds = smaller.groupBy("shingle", "component").agg(
            F.min("size").alias("size"), F.max("reach").alias("reach")
        )
        other_bounds = bounds.select(
            "shingle", struct("component", "size", "reach").alias("other")
        )
        is_cross_component = expr(
            "component < other.component OR component > other.component AND reach < size"
        )
        probes = lookup(postings, other_bounds, ["shingle"], "inner").filter(
            is_cross_component & _passes_size_filter()
        )
        probes = probes.select("shingle", "other.component", "node", "size", "reach")
        members = smaller.select(
            "shingle", "component", struct("node", "size", "reach").alias("other")
        )
        return _distinct_pairs(
            lookup(probes, members, ["shingle", "component"], "inner")
        )

    def links(self, pairs: DataFrame) -> DataFrame:
        """Store and return the pairs that meet the threshold, with their `overlap` and summed `sizes`."""
        pair_profiles = _join_pair_attributes(
            pairs, self._profiles.select("node", "size", "parity")
        )
        pair_profiles = pair_profiles.withColumn("sizes", col("a_size") + col("b_size"))
        min_difference = arrow_udf(_parity_distances, "long")("a_parity", "b_parity")
        candidates = pair_profiles.filter(
            self._suffices((col("sizes") - min_difference) / 2)
        )
        pairs = self._store(candidates.select("a", "b", "sizes"))

        segments = self._segments(
            pairs.select(explode(array("a", "b")).alias("node")).distinct()
        )
        pair_segments = lookup(
            pairs, segments.toDF("a", "fragment", "a_shingles"), ["a"], "inner"
        )
        pair_segments = lookup(
            pair_segments,
            segments.toDF("b", "fragment", "b_shingles"),
            ["b", "fragment"],
            "inner",
        )
        partial_overlap = size(array_intersect("a_shingles", "b_shingles"))
        overlaps = pair_segments.groupBy("a", "b", "sizes").agg(
            F.sum(partial_overlap).alias("overlap")
        )
        return self._store(overlaps.filter(self._suffices(col("overlap"))))

    def _suffices(self, overlap: Column) -> Column:
        return (100 + self._percent) * overlap >= self._percent * col("sizes")

    def _segments(self, nodes: DataFrame) -> DataFrame:
        """Return the nodes' shingles by fragment. Few sets are compared, so shingles are recomputed, not cached."""
        node_keys = self._store(self._profiles.select(*KEY, "node").join(nodes, "node"))
        texts = self._texts.drop("doc_id").join(node_keys, list(KEY))
        deduped = top_n_per_group(
            texts.select("node", "text"), ["node"], [col("node")], 1, "rank"
        )
        return self._store(
            map_batches(
                deduped,
                partial(_split_segments, self._order, self._words),
                _SEGMENTS_SCHEMA,
            )
        )


def _with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    return lookup(df, components, ["node"]).withColumn(
        "component", coalesce("component", "node")
    )


def _passes_size_filter() -> Column:
    return expr("size <= other.reach AND other.size <= reach")


def _distinct_pairs(candidates: DataFrame) -> DataFrame:
    pairs = candidates.filter(_passes_size_filter() & expr("node <> other.node"))
    return pairs.selectExpr(
        "least(node, other.node) AS a", "greatest(node, other.node) AS b"
    ).distinct()


def _join_pair_attributes(pairs: DataFrame, nodes: DataFrame) -> DataFrame:
    """Join the node attributes (the columns after `node`) to both sides of each pair, prefixed with `a_` and `b_`."""
    for side in "ab":
        pairs = lookup(
            pairs,
            nodes.toDF(side, *(f"{side}_{name}" for name in nodes.columns[1:])),
            [side],
            "inner",
        )
    return pairs


def _build_profiles(
    order: BroadcastResource,
    words: int,
    percent: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[dict]:
    for batch in chunk_batches(batches):
        sets = compute_shingle_sets(Texts.of(batch["text"]), words)
        sizes = np.array([len(shingles) for shingles in sets])
        prefix_lengths = np.minimum(sizes, sizes * (100 - percent) // 100 + 1)
        sort_keys = np.split(order.value.keys(np.concatenate(sets)), np.cumsum(sizes))
        prefixes = np.concatenate(
            [
                np.sort(doc_keys)[:length]
                for doc_keys, length in zip(sort_keys, prefix_lengths)
            ]
        )
        yield {
            **{name: batch[name] for name in ("doc_id", *KEY)},
            "size": sizes,
            "digest": [
                hashlib.blake2b(shingles, digest_size=16).digest() for shingles in sets
            ],
            "prefix": list_array(prefix_lengths, prefixes.view(np.int64)),
            "parity": [_parity_signature(shingles) for shingles in sets],
        }


def _parity_signature(shingles: np.ndarray) -> bytes:
    """Return a bitmap of count parities per hash bucket, using a power-of-two number of buckets (2-4 per shingle)."""
    n_buckets = 1 << max(6, (2 * len(shingles)).bit_length())
    return np.packbits(
        np.bincount(
            (shingles >> 24 & (n_buckets - 1)).view(np.int64), minlength=n_buckets
        )
        & 1
    ).tobytes()


def _parity_distances(left: pa.Array, right: pa.Array) -> pa.Array:
    def hamming_distance(*bitmaps: bytes) -> int:
        width = min(map(len, bitmaps))
        folded = 0
        concatenated = b"".join(bitmaps)
        for start in range(0, len(concatenated), width):
            folded ^= int.from_bytes(concatenated[start : start + width])
        return folded.bit_count()

    return pa.array(
        map(hamming_distance, left.to_pylist(), right.to_pylist()), pa.int64()
    )


def _split_segments(
    order: BroadcastResource, words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[dict]:
    for batch in chunk_batches(batches):
        sets = compute_shingle_sets(Texts.of(batch["text"]), words)
        shingles = np.concatenate(sets)
        row_ids = lengths_to_row_indices([len(shingle_set) for shingle_set in sets])
        fragment_ids = order.value.fragments(shingles)
        sort_order = np.argsort(fragment_ids, kind="stable")
        starts = np.flatnonzero(
            run_start_mask(fragment_ids[sort_order], row_ids[sort_order])
        )
        yield {
            "node": batch["node"].take(row_ids[sort_order[starts]]),
            "fragment": fragment_ids[sort_order[starts]],
            "shingles": list_array(
                np.diff(starts, append=len(shingles)),
                shingles[sort_order].view(np.int64),
            ),
        }
