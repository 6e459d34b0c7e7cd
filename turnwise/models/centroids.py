"""Nearest-centroid speaker classification: the prototype classifier of Snell et al. (2017)."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from turnwise.functions.literals import text
from turnwise.functions.numbers import COMPARISON_DECIMALS
from turnwise.models.networks import softmax
from turnwise.models.speaker_model import SpeakerModel, collect_classes
from turnwise.operators.frames import map_columns, summarize, to_matrix
from turnwise.operators.labels import label_dictionary
from turnwise.operators.skew import shard_groups, shard_count
from turnwise.session import run_concurrently
from turnwise.settings import EMBEDDING_WIDTH

SHARD_ROWS = 512


def mean_embeddings(
    chunks: DataFrame, *group_cols: str, width: int = EMBEDDING_WIDTH
) -> DataFrame:
    """Compute n_chunks and the ``centroid`` per ``group_cols`` and label. Expects valid embeddings."""
    avg_exprs = ", ".join(f"avg(embedding[{dim}])" for dim in range(width))
    return summarize(
        chunks,
        [*group_cols, "label"],
        "count(*) AS n_chunks",
        f"array({avg_exprs}) AS centroid",
    )


def centroid_model(centroids: DataFrame) -> SpeakerModel:
    """Build the linear model equivalent to a softmax over negative squared distances to the centroids."""
    rows = sorted(collect_classes(centroids.select("label", "centroid")))
    centroid_matrix = np.array([row.centroid for row in rows], ndmin=2)
    return SpeakerModel.linear(
        [row.label for row in rows], 2 * centroid_matrix, -(centroid_matrix**2).sum(1)
    )


def centroid_classes(centroids: DataFrame, name: str) -> DataFrame:
    """Build the centroid model as a table for ``SpeakerModel.from_table``. The table itself has no speaker limit."""
    return centroids.join(label_dictionary(centroids).table, "label").selectExpr(
        f"{text(name)} AS model_name",
        "label_id AS class_no",
        "label",
        "transform(centroid, value -> float(2 * value)) AS weights",
        "float(-aggregate(centroid, 0D, (total, value) -> total + value * value)) AS bias",
    )


def classify_leave_one_conversation_out(
    chunks: DataFrame, width: int = EMBEDDING_WIDTH
) -> DataFrame:
    """Predict pred_label and score for each chunk from the nearest centroid, holding out its own conversation.

    No model is fitted per conversation. Its centroids are derived by subtracting its own statistics, which are
    replicated to each of its shards, from the global sums.
    """
    global_stats, shards = run_concurrently(
        chunks.sparkSession,
        lambda: sorted(collect_classes(mean_embeddings(chunks, width=width))),
        lambda: shard_groups(chunks, "conversation_id", "chunk_id", SHARD_ROWS),
    )
    labels = pa.array([row.label for row in global_stats], pa.string())
    counts = np.array([row.n_chunks for row in global_stats], np.float64)
    sums = (
        np.array([row.centroid for row in global_stats]).reshape(-1, width)
        * counts[:, None]
    )

    def classify_batch(batch: pa.RecordBatch) -> Sequence[pa.Array]:
        shard_preds, shard_scores = [], []
        for members, held_out in zip(batch["members"], batch["own"]):
            class_ids = pc.index_in(held_out.values.field("label"), labels).to_numpy()
            held_out_counts = held_out.values.field("n_chunks").to_numpy()
            train_counts = counts.copy()
            train_sums = sums.copy()
            train_counts[class_ids] -= held_out_counts
            train_sums[class_ids] -= (
                to_matrix(held_out.values.field("centroid")) * held_out_counts[:, None]
            )
            preds, scores = _predict_nearest_centroid(
                to_matrix(members.values.field("embedding")), train_sums, train_counts
            )
            shard_preds.append(preds)
            shard_scores.append(scores)
        offsets = np.cumsum([0, *map(len, shard_preds)], dtype=np.int32)
        preds = np.concatenate(shard_preds)
        scores = np.concatenate(shard_scores)
        columns = labels.take(pa.array(preds, mask=preds < 0)), pa.array(
            scores, mask=preds < 0
        )
        return [pa.ListArray.from_arrays(offsets, column) for column in columns]

    conversation_stats = summarize(
        mean_embeddings(chunks, "conversation_id", width=width),
        ["conversation_id"],
        "collect_list(struct(label, n_chunks, centroid)) AS own",
        f"{shard_count('sum(n_chunks)', SHARD_ROWS)} AS n_shards",
    ).selectExpr(
        "conversation_id", "own", "explode(sequence(0L, n_shards - 1)) AS shard"
    )
    joined = shards.join(
        conversation_stats.hint("merge"), ["conversation_id", "shard"]
    ).selectExpr(
        "conversation_id",
        "members.chunk_id",
        "members.label AS true_label",
        "members",
        "own",
    )
    output_schema = "pred_label ARRAY<STRING>, score ARRAY<DOUBLE>"
    classified = map_columns(
        joined, ["members", "own"], output_schema, lambda: classify_batch
    )
    return classified.selectExpr(
        "conversation_id", "inline(arrays_zip(chunk_id, true_label, pred_label, score))"
    )


def _predict_nearest_centroid(
    points: np.ndarray, sums: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each point's nearest non-empty class (-1 if all classes are empty) and its probability."""
    candidates = np.flatnonzero(counts)
    if not len(candidates):
        return np.full(len(points), -1), np.zeros(len(points))
    centroids = sums[candidates] / counts[candidates, None]
    sq_distances = (
        (points**2).sum(1, keepdims=True)
        - 2 * points @ centroids.T
        + (centroids**2).sum(1)
    )
    nearest = sq_distances.round(COMPARISON_DECIMALS).argmin(1)
    return candidates[nearest], softmax(-sq_distances)[np.arange(len(points)), nearest]
