"""Deduplicate embeddings with random-hyperplane LSH (Charikar 2002), cosine similarity and connected components."""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, size, xxhash64

from turnwise.llm.buckets import (
    Buckets,
    is_first_shared_band,
    map_tiles,
    candidate_pairs,
)
from turnwise.llm.components import connected_components, spanning_edges
from turnwise.llm.tasks import make_arrow_udf
from turnwise.llm.text import combine_hashes
from turnwise.operators.frames import from_matrix, summarize, to_matrix
from turnwise.operators.skew import Lookup
from turnwise.storage.scratch import materialize

# Target number of vector elements per block. Each vector counts as its dimension plus a fixed overhead.
BLOCK_VALUES = 1 << 20
_VECTOR_OVERHEAD = 1000

_HASH_BATCH_SIZE = 1024

_VALID_VECTOR_FILTER = (
    "label IS NOT NULL AND exists(vector, x -> x <> 0)"
    " AND forall(vector, x -> coalesce(abs(x) < double('inf'), false))"
)


@dataclass(frozen=True)
class Hyperplanes:
    """LSH with ``n_tables`` hash tables, each keyed by the signs of ``n_bits`` random projections."""

    n_bits: int
    n_tables: int
    seed: int

    @staticmethod
    def sized(
        n_vectors: int, threshold: float, miss_rate: float, seed: int
    ) -> "Hyperplanes":
        """Choose enough bits to keep random collisions rare, and enough tables to still meet ``miss_rate``."""
        bit_match_prob = 1 - math.acos(threshold) / math.pi
        n_bits = min(n_vectors.bit_length() + 4, 62)
        table_miss_prob = max(1 - bit_match_prob**n_bits, miss_rate)
        return Hyperplanes(
            n_bits, math.ceil(math.log(miss_rate, table_miss_prob)), seed
        )

    def buckets(self, vector: Column, scope: Column) -> Column:
        """Return one bucket key per table. Only vectors with the same dimension and ``scope`` can share a key."""

        def compute_bucket_keys(vectors: pa.Array, scopes: pa.Array) -> pa.Array:
            signatures = np.empty((len(vectors), self.n_tables), np.uint64)
            bit_weights = np.uint64(1) << np.arange(self.n_bits, dtype=np.uint64)
            for rows in _group_by_length(vectors):
                unit_vectors = _l2_normalize(vectors.take(rows))
                planes = np.random.default_rng(self.seed).normal(
                    size=(unit_vectors.shape[1], self.n_tables * self.n_bits)
                )
                for start in range(0, len(rows), _HASH_BATCH_SIZE):
                    batch = slice(start, start + _HASH_BATCH_SIZE)
                    sign_bits = unit_vectors[batch] @ planes > 0
                    signatures[rows[batch]] = (
                        sign_bits.reshape(-1, self.n_tables, self.n_bits) @ bit_weights
                    )
            table_hashes = combine_hashes(
                scopes.to_numpy().view(np.uint64)[:, None], np.arange(self.n_tables)
            )
            return from_matrix(combine_hashes(table_hashes, signatures).view(np.int64))

        return make_arrow_udf(lambda: compute_bucket_keys, "ARRAY<BIGINT>")(
            vector, xxhash64(scope, size(vector))
        )


def link_near_vectors(
    vectors: DataFrame, threshold: float = 0.98, miss_rate: float = 1e-5, seed: int = 0
) -> DataFrame:
    """Link vectors (vec_id, embedding, label) with the same label and cosine similarity of at least ``threshold``.

    Returns one row per input row: vec_id, n_links (number of other rows linked directly), component_id (smallest
    vec_id in the connected component) and kept (whether vec_id equals component_id). Pairs below the threshold
    are never linked. A pair exactly at the threshold is missed with probability ``miss_rate``, and more similar
    pairs far less often.

    A row has no links if its id, label or vector is null, or if the vector is empty, all zeros or has a null or
    non-finite element. Vectors of different dimensions are never linked. Duplicate rows link like any identical
    vectors. Rows with the same id form a single node, so they must have the same vector for n_links to be
    meaningful. Other columns are ignored, and empty input returns no rows.
    """
    if not 0 < threshold < 1 or not 0 < miss_rate < 1:
        raise ValueError("threshold and miss_rate must lie between 0 and 1")
    rows = vectors.selectExpr(
        "bigint(vec_id) AS id", "CAST(embedding AS ARRAY<DOUBLE>) AS vector", "label"
    )
    digest = "unhex(sha2(to_json(struct(label, vector)), 256))"
    rows = rows.selectExpr(
        "*", f"if(id IS NOT NULL AND {_VALID_VECTOR_FILTER}, {digest}, NULL) AS digest"
    )
    valid_rows = rows.filter("digest IS NOT NULL")
    deduplicated = materialize(
        summarize(
            valid_rows, ["digest", "label", "vector"], "min(id) AS id", "count(*) AS n"
        ),
        "unique",
    )

    planes = Hyperplanes.sized(deduplicated.count(), threshold, miss_rate, seed)
    hashed = deduplicated.select(
        "id",
        (size("vector") + _VECTOR_OVERHEAD).alias("load"),
        planes.buckets(col("vector"), col("label")).alias("buckets"),
        "vector",
        "n",
    )
    items = materialize(hashed, "hashed")
    buckets = Buckets(items)
    pivot_neighbors = _find_pivot_neighbors(buckets, items, threshold)
    tiles = buckets.tiles(pivot_neighbors, BLOCK_VALUES).join(items.drop("load"), "id")
    tile_matches = materialize(_compare_tiles(tiles, threshold), "found")

    edges = tile_matches.select("id", "other").union(pivot_neighbors.table)
    clustered = pivot_neighbors.attach(deduplicated, "digest", "left").selectExpr(
        "digest", "id", "n", "coalesce(pivot, id) AS ball"
    )
    cluster_sizes = Lookup.of(
        summarize(clustered, ["ball"], "sum(n) AS in_ball").filter("in_ball > 1"),
        "ball",
    )
    link_stats = (
        cluster_sizes.attach(clustered, "id", "left")
        .join(summarize(tile_matches, ["id"], "sum(n_links) AS outside"), "id", "left")
        .join(connected_components(edges), "id", "left")
        .selectExpr(
            "digest",
            "coalesce(in_ball - 1, 0) + coalesce(outside, 0) AS n_links",
            "coalesce(component_id, id) AS component_id",
        )
    )
    # Derive the join key of invalid rows from their id to avoid skew on null keys.
    keyed = rows.selectExpr("id", "coalesce(digest, unhex(hex(id))) AS digest")
    return (
        Lookup.of(link_stats.filter("n_links > 0"), "digest")
        .attach(keyed, "id", "left")
        .selectExpr(
            "id AS vec_id",
            "coalesce(n_links, 0) AS n_links",
            "coalesce(component_id, id) AS component_id",
            "coalesce(component_id = id, true) AS kept",
        )
    )


def _find_pivot_neighbors(
    buckets: Buckets, items: DataFrame, threshold: float
) -> Lookup:
    """Return (id, pivot) pairs within half the threshold angle. Vectors that close to one pivot form a clique."""

    def compute_similarities(vectors: pa.Array, centers: pa.Array) -> pa.Array:
        similarities = np.zeros(len(vectors))
        for rows in _group_by_length(vectors):
            similarities[rows] = (
                _l2_normalize(vectors.take(rows)) * _l2_normalize(centers.take(rows))
            ).sum(axis=1)
        return pa.array(similarities)

    pairs = buckets.with_pivots(items.select("id", "vector"))
    similarity = make_arrow_udf(lambda: compute_similarities, "DOUBLE")(
        col("vector"), col("center")
    )
    scored_pairs = pairs.filter("size(vector) = size(center)").withColumn(
        "cosine", similarity
    )
    neighbors = scored_pairs.filter(
        col("cosine") > math.cos(math.acos(threshold) / 2) + 1e-12
    )
    return Lookup.of(neighbors.select("id", "pivot"), "id")


def _compare_tiles(tiles: DataFrame, threshold: float) -> DataFrame:
    """Return the link count and one spanning edge for each linked vector in each tile."""

    def compare_tile(tile: pa.RecordBatch) -> list[np.ndarray] | None:
        left, right, pair_mask = candidate_pairs(tile)
        unit_vectors = _l2_normalize(tile["vector"])
        pair_mask &= unit_vectors[left] @ unit_vectors[right].T >= threshold
        if not pair_mask.any():
            return None
        pair_mask &= is_first_shared_band(tile, left, right)
        ids = tile["id"].to_numpy()
        row_counts = tile["n"].to_numpy()
        n_links = np.zeros(len(tile), np.int64)
        parents = np.arange(len(tile))
        n_links[left] += pair_mask @ row_counts[right]
        n_links[right] += row_counts[left] @ pair_mask
        left_indices, right_indices = np.nonzero(pair_mask)
        nodes, roots = spanning_edges(left[left_indices], right[right_indices])
        parents[nodes] = roots
        return [column[n_links > 0] for column in (ids, n_links, ids[parents])]

    return map_tiles(
        tiles, lambda: compare_tile, "id BIGINT, n_links BIGINT, other BIGINT"
    )


def _group_by_length(vectors: pa.Array) -> Iterator[np.ndarray]:
    lengths = vectors.value_lengths().to_numpy()
    return (np.flatnonzero(lengths == length) for length in np.unique(lengths))


def _l2_normalize(vectors: pa.Array) -> np.ndarray:
    """Scale vectors to unit norm. Factoring out the largest exponent first prevents overflow when squaring."""
    matrix = to_matrix(vectors)
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
