"""Connected components via alternating star operations (Kiveris et al. 2014), with partition-local contraction."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netkiln.llm.tasks import Batches, batch_by_size, map_batches
from netkiln.operators.joins import salted_join
from netkiln.runtime import materialize

EDGE_SCHEMA = "node long, root long"

_EDGE_BATCH_SIZE = 1 << 20

Edges = tuple[np.ndarray, np.ndarray]


def _build_star_edges(endpoints: np.ndarray) -> Edges:
    """Connect each node of an in-memory graph directly to the smallest node in its component."""
    nodes, endpoints = np.unique(endpoints, return_inverse=True)
    parent = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        endpoints = parent[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    non_root = parent != np.arange(len(nodes))
    return nodes[non_root], nodes[parent[non_root]]


def contract_edges(edges: Iterable[Edges]) -> Iterator[Edges]:
    """Contract each batch of about a million edges into stars with one edge per node, preserving connectivity."""
    for batch in batch_by_size(edges, lambda pair: len(pair[0]), _EDGE_BATCH_SIZE):
        yield _build_star_edges(np.concatenate(batch, axis=1))


def _contract_partition(batches: Batches) -> Iterator[Edges]:
    return contract_edges(
        (batch["node"].to_numpy(), batch["root"].to_numpy()) for batch in batches
    )


def _has_converged(edges: DataFrame) -> bool:
    """Check that every node has exactly one root and that no root has a parent."""
    assignments = edges.union(edges.select("root", "root"))
    return (
        assignments.groupBy("node")
        .agg((F.min("root") < F.max("root")).alias("torn"))
        .filter("torn")
        .isEmpty()
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each node to the smallest node in its component, given edges with ``node`` and ``root`` columns.

    Returns one row per node, excluding the component roots. The number of iterations is logarithmic in the longest
    path. Each iteration writes a reliable checkpoint and never increases the edge count. A salted join handles skew
    from high-degree nodes.
    """
    while True:
        edges = materialize(
            map_batches(edges.repartition("node"), _contract_partition, EDGE_SCHEMA)
        )
        if _has_converged(edges):
            return edges.distinct()
        parents = edges.groupBy("node").agg(F.min("root")).toDF("root", "above")
        joined = salted_join(edges, parents, ["root"], spread_by="node", how="left")
        edges = joined.select("node", F.coalesce("above", "root").alias("root"))
