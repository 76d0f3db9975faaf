"""Graph algorithms implemented as iterative joins over edges with `source` and `target` columns.

Each iteration is materialized in shared scratch storage, so query plans stay short and losing an executor
only requires recomputing one iteration.
"""

from functools import reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, least, lit, struct, when, xxhash64

from webtally.operators.groups import lookup
from webtally.runtime import materialize

# Number of materialized BFS layers to union before compacting them into one table.
_MAX_OPEN_LAYERS = 8


def resolve_chains(edges: DataFrame, max_hops: int) -> DataFrame:
    """Resolve each source to its terminal node. Every source must have exactly one outgoing edge.

    Returns `source`, `target` (the terminal node) and `hops`. The last two are null if the chain has a cycle or
    exceeds `max_hops`. Uses pointer jumping, which doubles the distance covered in each iteration.
    """
    paths = materialize(edges.select("source", "target", lit(1).alias("hops")))
    hops_covered = 1
    while hops_covered <= max_hops:
        next_paths = paths.selectExpr(
            "source AS target", "target AS further", "hops AS more_hops"
        )
        # Paths shorter than `hops_covered` have already reached a terminal node.
        extended_paths = lookup(
            paths.filter(col("hops") == hops_covered), next_paths, ["target"]
        ).selectExpr(
            "source",
            "coalesce(further, target) AS target",
            "hops + coalesce(more_hops, 0) AS hops",
        )
        paths = materialize(
            paths.filter(col("hops") < hops_covered).unionByName(extended_paths)
        )
        hops_covered *= 2
    is_resolved = col("hops") <= max_hops
    return paths.select(
        "source",
        *[when(is_resolved, col(name)).alias(name) for name in ("target", "hops")]
    )


def compute_shortest_depths(start_nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Run a breadth-first search from `start_nodes.node` and return every reachable `node` with its `depth`."""
    frontier = start_nodes = materialize(
        start_nodes.select("node").distinct().withColumn("depth", lit(0))
    )
    # Drop edges into the start nodes (often the majority), so no iteration has to check those nodes again.
    edges = materialize(
        lookup(edges, start_nodes.selectExpr("node AS target"), ["target"], "left_anti")
    )
    visited = start_nodes.limit(0)
    for depth in count(1):
        outgoing_edges = lookup(
            edges, frontier.selectExpr("node AS source"), ["source"], "left_semi"
        )
        unvisited = lookup(
            outgoing_edges.selectExpr("target AS node").distinct(),
            visited,
            ["node"],
            "left_anti",
        )
        frontier = materialize(unvisited.withColumn("depth", lit(depth)))
        if frontier.isEmpty():
            return start_nodes.union(visited)
        visited = visited.union(frontier)
        if depth % _MAX_OPEN_LAYERS == 0:
            visited = materialize(visited)


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` that has an edge to another node with a representative node of its `component`.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): every node merges into the neighbour with
    the smallest hash. The graph shrinks by a constant factor per iteration, regardless of its diameter.
    """
    mappings = []
    edges = _symmetrize_edges(edges)
    while not edges.isEmpty():
        seed = lit(len(mappings))
        hashed_nodes = [
            struct(xxhash64(seed, name).alias("lot"), col(name).alias("node"))
            for name in edges.columns
        ]
        mapping = materialize(
            edges.groupBy(col("source").alias("node")).agg(
                F.min(least(*hashed_nodes))["node"].alias("component")
            )
        )
        mappings.append(mapping)
        edges = _symmetrize_edges(
            _relabel(_relabel(edges, "source", mapping), "target", mapping)
        )
    if not mappings:
        return edges.toDF("node", "component")
    return reduce(
        lambda acc, previous_mapping: _relabel(previous_mapping, "component", acc),
        reversed(mappings),
    )


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    bidirectional_sql = "inline(array(struct(source, target), struct(target AS source, source AS target)))"
    return materialize(
        edges.filter("source <> target").selectExpr(bidirectional_sql).distinct()
    )


def _relabel(df: DataFrame, col_name: str, mapping: DataFrame) -> DataFrame:
    joined = lookup(
        df, mapping.select("node", "component").toDF(col_name, "_label"), [col_name]
    )
    return joined.withColumn(col_name, coalesce("_label", col_name)).drop("_label")
