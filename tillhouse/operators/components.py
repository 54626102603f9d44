"""Connected components by iterative graph contraction.

Each pass maps every node to a representative (``leader``) in its component and rewrites the edges
between representatives, until no edges remain. Representatives are chosen by pseudo-random
priority, which removes a constant fraction of the nodes per pass regardless of graph topology
(Boegeholz, Brand and Todor, "In-database connected component analysis", 2020). Each task also fully
contracts its local subgraph, so once the graph is small the remaining passes collapse into one.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.scratch import checkpoint_df, materialize

Batches = Iterator[pa.RecordBatch]


def connected_components(edges: DataFrame) -> DataFrame:
    """Find the connected components of an undirected graph of bigint ``(source, target)`` edges.

    Returns ``node`` and ``component``, the id of an arbitrary node in the same component.
    """
    edges = checkpoint_df(edges)
    mappings: list[DataFrame] = []
    while not mappings or not edges.isEmpty():
        mappings.append(checkpoint_df(_find_representatives(edges, seed=len(mappings))))
        # A checkpoint would keep the joins' size estimate, whose digit count triples every pass
        # until query planning stalls. Materializing a table resets the estimate to the actual size.
        edges = materialize(_contract_edges(edges, mappings[-1]))

    # Resolve labels in reverse from the last (smallest) mapping, so each is joined only once.
    labels = mappings.pop()
    for mapping in reversed(mappings):
        resolved = labels.selectExpr("node AS leader", "leader AS final")
        labels = mapping.join(resolved, "leader", "left").selectExpr(
            "node", "coalesce(final, leader) AS leader"
        )
    return labels.withColumnRenamed("leader", "component")


def _find_representatives(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the node with the lowest priority value in its task-local components."""
    symmetric_edges = edges.selectExpr(
        "inline(array(struct(source, target), struct(target AS source, source AS target)))"
    )
    # Rebalancing co-locates a node's edges, but splits skewed high-degree nodes across tasks.
    candidates = symmetric_edges.hint("rebalance", "source").mapInArrow(
        _make_local_representative_finder(seed),
        "node bigint, leader bigint, priority bigint",
    )
    return candidates.groupBy("node").agg(
        F.min_by("leader", "priority").alias("leader")
    )


def _contract_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    for endpoint in ("source", "target"):
        edges = edges.join(
            mapping.selectExpr(f"node AS {endpoint}", f"leader AS {endpoint}_leader"),
            endpoint,
        )
    endpoints = "source_leader, target_leader"
    cross_edges = edges.filter("source_leader <> target_leader")
    return cross_edges.selectExpr(
        f"least({endpoints}) AS source", f"greatest({endpoints}) AS target"
    ).distinct()


def _make_local_representative_finder(seed: int) -> Callable[[Batches], Batches]:
    def compute_priorities(nodes: np.ndarray) -> np.ndarray:
        """Hash node ids with the SplitMix64 mixer. It is bijective, so priorities never collide."""
        bits = nodes.view(np.uint64) + np.uint64(
            (seed + 1) * 0x9E3779B97F4A7C15 % 2**64
        )
        bits = (bits ^ (bits >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
        bits = (bits ^ (bits >> 27)) * np.uint64(0x94D049BB133111EB)
        return (bits ^ (bits >> 31)).view(np.int64)

    def find_local_representatives(batches: Batches) -> Batches:
        chunks = [
            np.stack([column.to_numpy() for column in batch.columns])
            for batch in batches
        ]
        if not chunks:
            return
        endpoints = np.concatenate(chunks, axis=1).ravel()
        priority, first_indices, ranks = np.unique(
            compute_priorities(endpoints), return_index=True, return_inverse=True
        )
        edges = ranks.reshape(2, -1)
        parent = np.arange(len(priority))
        while edges.size:
            np.minimum.at(parent, edges.max(axis=0), edges.min(axis=0))
            while not np.array_equal(parent, grandparent := parent[parent]):
                parent = grandparent
            edges = parent[edges]
            edges = edges[:, edges[0] != edges[1]]
        nodes = endpoints[first_indices]
        yield pa.record_batch(
            {"node": nodes, "leader": nodes[parent], "priority": priority[parent]}
        )

    return find_local_representatives
