"""Connected components by alternating large-star and small-star steps (Kiveris et al. 2014)."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from turnwise.operators.frames import summarize
from turnwise.operators.skew import Lookup
from turnwise.storage.scratch import materialize

EDGE_SCHEMA = "id BIGINT, other BIGINT"

# Approximate number of edges a task contracts at a time before they are shuffled.
MAX_LOCAL_EDGES = 500_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Compute (id, component_id) from edges (id, other), where component_id is the smallest reachable id.

    Returns one row per id, except the smallest in each component. Edges are undirected and may include duplicates
    and self-loops; edges with a null endpoint are ignored. Every step is materialized, so losing an executor
    only reruns that executor's tasks.
    """
    oriented = edges.filter("id <> other").selectExpr(
        "greatest(id, other) AS id", "least(id, other) AS other"
    )
    edges = materialize(oriented, "links")
    edges = _contract_edges(edges, edges.count())
    while not _is_star_forest(edges):
        edges = _contract_edges(
            _small_star(materialize(_large_star(edges), "links")), edges.count()
        )
    return edges.withColumnRenamed("other", "component_id")


def spanning_edges(src: np.ndarray, dst: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a minimal edge set with the same connectivity, linking each id to the smallest in its component."""
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    left = endpoints[: len(src)]
    right = endpoints[len(src) :]
    parent = np.arange(len(nodes))
    while (unmerged := left != right).any():
        left, right = left[unmerged], right[unmerged]
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        left, right = parent[left], parent[right]
    non_root = parent != np.arange(len(nodes))
    return nodes[non_root], nodes[parent[non_root]]


def _contract_edges(edges: DataFrame, n_edges: int) -> DataFrame:
    """Contract edges per partition. Larger partitions compress more paths, so coalesce up to MAX_LOCAL_EDGES."""

    def contract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _coalesce_batches(batches, MAX_LOCAL_EDGES):
            contracted = spanning_edges(
                table["id"].to_numpy(), table["other"].to_numpy()
            )
            yield pa.record_batch(list(contracted), names=["id", "other"])

    return materialize(
        edges.distinct()
        .coalesce(n_edges // MAX_LOCAL_EDGES + 1)
        .mapInArrow(contract, EDGE_SCHEMA),
        "links",
    )


def _coalesce_batches(
    batches: Iterator[pa.RecordBatch], target_rows: int
) -> Iterator[pa.Table]:
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= target_rows:
            yield pa.Table.from_batches(buffer)
            buffer = []
    if buffer:
        yield pa.Table.from_batches(buffer)


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node with an edge to a smaller id has no other edges."""
    endpoints = edges.selectExpr("stack(2, id, true, other, false) AS (id, points)")
    return (
        summarize(endpoints, ["id"], "count(*) > 1 AND any(points) AS unsettled")
        .filter("unsettled")
        .count()
        == 0
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbour, if smaller still."""
    min_neighbours = Lookup.of(
        summarize(edges, ["id AS other"], "min(other) AS lowest"), "other"
    )
    return min_neighbours.attach(edges, "id", "left").selectExpr(
        "id", "coalesce(lowest, other) AS other"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    min_neighbours = Lookup.of(summarize(edges, ["id"], "min(other) AS lowest"), "id")
    return min_neighbours.attach(edges, "other").selectExpr(
        "if(other = lowest, id, other) AS id", "lowest AS other"
    )
