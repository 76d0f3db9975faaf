"""Connected components of a sparse document graph."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce

from webtally.llm.documents import map_batches
from webtally.operators.graphs import connected_components
from webtally.operators.groups import lookup
from webtally.runtime import Workspace


def find_linked_components(
    edges: DataFrame, workspace: Workspace, edges_per_task: int = 1 << 19
) -> DataFrame:
    """Label each `node` in the materialized edges (`a`, `b`) with a representative node as its `component`.

    Each task first contracts about `edges_per_task` edges locally. Only the boundary edges, from nodes that span
    multiple partitions, go through the general algorithm and its iterative joins.
    """
    partitioned_edges = edges.select("a", "b").repartition(
        1 + edges.count() // edges_per_task
    )
    local_roots = workspace.store(
        map_batches(partitioned_edges, _contract_edges, "node long, root long")
    )
    min_roots = workspace.store(
        local_roots.groupBy("node").agg(F.min("root").alias("least"))
    )
    boundary_edges = lookup(local_roots, min_roots, ["node"], "inner").selectExpr(
        "root AS source", "least AS target"
    )
    components = connected_components(boundary_edges).withColumnRenamed("node", "least")
    return lookup(min_roots, components, ["least"]).select(
        "node", coalesce("component", "least").alias("component")
    )


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Run union-find: link each root to its smallest neighbour and compress paths until no edge spans two trees."""
    edges = np.concatenate(
        [np.zeros((2, 0), np.int64), *(np.stack(batch.columns) for batch in batches)],
        axis=1,
    )
    nodes, (a, b) = np.unique(edges, return_inverse=True)
    root = np.arange(len(nodes))
    while (roots_differ := root[a] != root[b]).any():
        a = root[a[roots_differ]]
        b = root[b[roots_differ]]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(root[root], root):
            root = root[root]
    yield {"node": nodes, "root": nodes[root]}
