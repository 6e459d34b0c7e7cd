"""Unsupervised speaker clustering within each conversation or recording."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from turnwise.operators.frames import (
    map_columns,
    over,
    max_rows_per_batch,
    summarize,
    to_matrix,
)
from turnwise.operators.skew import Lookup, shard_groups
from turnwise.storage.scratch import checkpoint

# Rows per shard, and the number of shards whose clusters are merged in one step.
SHARD_ROWS = 256
MERGE_FAN_IN = 16

# Approximate lower bound on the mean cosine similarity between embeddings of the same speaker.
VOICE_SIMILARITY_THRESHOLD = 0.4


def cluster_voices(
    df: DataFrame,
    group_col: str,
    id_col: str,
    threshold: float = VOICE_SIMILARITY_THRESHOLD,
) -> DataFrame:
    """Return ``group_col``, ``id_col`` and ``cluster_no``, numbered from 0 per group in order of lowest row id.

    Uses average-linkage clustering on the cosine similarity of ``embedding``. Clusters merge while their
    mean similarity is at least ``threshold``, so the number of clusters is not fixed. A cluster is fully
    described by its sum and count, so each shard of a group is clustered independently and the summaries
    are merged by tree aggregation. Each row is then assigned to the nearest centroid in its group.
    """

    def cluster_shards(batch: pa.RecordBatch) -> list[pa.Array]:
        singletons = (
            np.column_stack([vectors, np.ones(len(vectors))])
            for vectors in _iter_normalized_embeddings(batch)
        )
        return [
            _from_matrices(
                [_agglomerate(clusters, threshold) for clusters in singletons]
            )
        ]

    def merge_summaries(batch: pa.RecordBatch) -> list[pa.Array]:
        matrices = _to_matrices(batch["voices"], batch["voices"].flatten())
        return [
            _from_matrices([_agglomerate(clusters, threshold) for clusters in matrices])
        ]

    shards = checkpoint(
        shard_groups(
            df.select(group_col, id_col, "embedding"), group_col, id_col, SHARD_ROWS
        )
    )
    output_schema = "voices ARRAY<ARRAY<DOUBLE>>"
    summaries = map_columns(shards, ["members"], output_schema, lambda: cluster_shards)
    max_shard = shards.selectExpr("max(shard)").first()[0]
    while max_shard:
        concat_expr = (
            "flatten(sort_array(collect_list(struct(shard, voices))).voices) AS voices"
        )
        grouped = summarize(
            summaries, [group_col, f"shard DIV {MERGE_FAN_IN} AS shard"], concat_expr
        )
        summaries = map_columns(
            grouped, ["voices"], output_schema, lambda: merge_summaries
        )
        max_shard //= MERGE_FAN_IN

    candidates = Lookup.of(summaries.drop("shard"), group_col).attach(shards, "shard")
    with_ids = candidates.selectExpr(
        group_col, f"members.{id_col} AS {id_col}", "members", "voices"
    )
    nearest = map_columns(
        with_ids,
        ["members", "voices"],
        "voice ARRAY<BIGINT>",
        lambda: _assign_nearest_voices,
    )
    assignments = checkpoint(nearest).selectExpr(
        group_col, f"inline(arrays_zip({id_col}, voice))"
    )
    cluster_ids = summarize(
        assignments, [group_col, "voice"], f"min({id_col}) AS first_id"
    ).selectExpr(
        group_col,
        "voice",
        f"row_number() {over([group_col], 'first_id')} - 1 AS cluster_no",
    )
    return (
        Lookup.of(cluster_ids, group_col, "voice")
        .attach(assignments, id_col)
        .select(group_col, id_col, "cluster_no")
    )


def cluster_voices_locally(
    embeddings: np.ndarray, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """Cluster a small matrix in memory. Return unit centroids and row labels, numbered by first appearance."""
    normalized = _l2_normalize(embeddings)
    centroids = _l2_normalize(
        _agglomerate(
            np.column_stack([normalized, np.ones(len(normalized))]), threshold
        )[:, :-1]
    )
    cluster_ids, first_rows, labels = np.unique(
        _find_nearest_neighbors(normalized, centroids)[0],
        return_index=True,
        return_inverse=True,
    )
    order = np.argsort(first_rows)
    return centroids[cluster_ids[order]].astype(np.float32), np.argsort(order)[labels]


def _agglomerate(clusters: np.ndarray, threshold: float) -> np.ndarray:
    """Merge mutual nearest neighbors in rounds. Each cluster is a row of summed unit vectors followed by a count."""
    # Zero embeddings have no similarity to anything, so keep just one as a representative.
    clusters = np.delete(clusters, np.flatnonzero(~clusters[:, :-1].any(1))[1:], axis=0)
    while len(clusters) > 1:
        centroids = clusters[:, :-1] / clusters[:, -1:]
        indices, (nearest, scores) = np.arange(len(centroids)), _find_nearest_neighbors(
            centroids, centroids
        )
        if scores.max() < threshold:
            break
        to_merge = indices[
            (nearest[nearest] == indices) & (indices < nearest) & (scores >= threshold)
        ]
        # With near ties, rounding error may leave no mutual pair. Fall back to the most similar pair.
        to_merge = to_merge if len(to_merge) else scores.argmax(keepdims=True)
        clusters[to_merge] += clusters[nearest[to_merge]]
        clusters = np.delete(clusters, nearest[to_merge], axis=0)
    return clusters


def _find_nearest_neighbors(
    queries: np.ndarray, candidates: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index and dot product of each query's highest-scoring candidate, excluding self-matches."""
    nearest = np.empty(len(queries), int)
    scores = np.empty(len(queries))
    batch_size = max_rows_per_batch(len(candidates))
    for start in range(0, len(queries), batch_size):
        products = queries[start : start + batch_size] @ candidates.T
        if queries is candidates:
            np.fill_diagonal(products[:, start:], -np.inf)
        nearest[start : start + batch_size], scores[start : start + batch_size] = (
            products.argmax(1),
            products.max(1),
        )
    return nearest, scores


def _assign_nearest_voices(batch: pa.RecordBatch) -> list[pa.Array]:
    summaries = _to_matrices(batch["voices"], batch["voices"].flatten())
    nearest = [
        _find_nearest_neighbors(vectors, _l2_normalize(sums[:, :-1]))[0]
        for vectors, sums in zip(_iter_normalized_embeddings(batch), summaries)
    ]
    return [pa.array(nearest, pa.list_(pa.int64()))]


def _iter_normalized_embeddings(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
    members = batch["members"]
    return map(
        _l2_normalize, _to_matrices(members, members.flatten().field("embedding"))
    )


def _to_matrices(list_array: pa.ListArray, vectors: pa.Array) -> list[np.ndarray]:
    return np.split(
        to_matrix(vectors), np.cumsum(list_array.value_lengths().to_numpy())[:-1]
    )


def _from_matrices(matrices: list[np.ndarray]) -> pa.Array:
    return pa.array(
        [matrix.tolist() for matrix in matrices], pa.list_(pa.list_(pa.float64()))
    )


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(
        np.linalg.norm(vectors, axis=1, keepdims=True), np.finfo(float).tiny
    )
