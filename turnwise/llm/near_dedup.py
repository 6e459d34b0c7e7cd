"""Near-duplicate detection using DartMinHash LSH, exact similarity verification and connected components.

Each text is represented as a multiset of shingles (lowercased word n-grams). Texts are compared by weighted
Jaccard similarity, with shingle counts as weights.

The corpus is shuffled only if a list of ids is too large to be broadcast.

The text column is scanned twice: once to compute signatures, and once to materialize the candidate texts,
which share an LSH bucket with a different text.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, sha2, struct, unhex

from turnwise.llm.buckets import (
    Buckets,
    TileComparator,
    is_first_shared_band,
    map_tiles,
    candidate_pairs,
)
from turnwise.llm.components import EDGE_SCHEMA, connected_components, spanning_edges
from turnwise.llm.darts import DartMinHash, WeightedSets
from turnwise.llm.tasks import make_arrow_udf, to_struct_array, with_struct_fields
from turnwise.llm.text import (
    Scanner,
    combine_hashes,
    expand_counts,
    lengths_to_offsets,
    find_runs,
    to_strings,
)
from turnwise.operators.frames import from_matrix, summarize
from turnwise.operators.skew import Lookup
from turnwise.storage.scratch import materialize

# Approximate block size in shingles. Each text adds a fixed overhead on top of its shingle count.
BLOCK_SHINGLES = 1 << 19
_TEXT_OVERHEAD = 400

# Skip fetching texts for a pair whose signature agreement is this many standard deviations below the threshold.
_DEVIATIONS = 5

_TILE_MEMBER_SCHEMA = "bucket BIGINT, tile_no BIGINT, id BIGINT, group_id BIGINT, on_left BOOLEAN, on_right BOOLEAN"


@dataclass(frozen=True)
class SimilarityConfig:
    """Near-duplicate detection settings. With the defaults, the miss rate at the threshold is 1 in 200,000 pairs."""

    threshold: float = 0.8
    shingle_words: int = 5
    n_bands: int = 32
    band_size: int = 5
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            not 0 < self.threshold <= 1
            or min(self.shingle_words, self.n_bands, self.band_size) < 1
        ):
            raise ValueError(
                "The threshold must lie in (0, 1], and sizes must be positive"
            )

    @property
    def n_coordinates(self) -> int:
        return self.n_bands * self.band_size


def near_duplicate_clusters(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Cluster near-duplicate documents, returning class_id, kept and n_rows for each doc_id.

    Pairs with a similarity at or above the threshold are linked. class_id is the smallest doc_id in the connected
    component, and only that document is marked as kept. Texts are never truncated, and null is treated as empty.
    A text shorter than a shingle becomes a single shingle, and texts without words match only exact duplicates.
    The n_rows rows that share an id count as one document, and rows with a null id are dropped. Other columns are
    ignored, and empty input returns no rows.
    """
    docs = docs.selectExpr("bigint(doc_id) AS id", "coalesce(text, '') AS text").filter(
        "id IS NOT NULL"
    )
    hashed_docs = docs.withColumn("digest", unhex(sha2("text", 256)))
    sketches = materialize(
        with_struct_fields(hashed_docs, _minhash_sketch(col("text"), config)).drop(
            "text"
        ),
        "sketches",
    )
    unique_sketches, exact_edges = _collapse_exact_duplicates(sketches)

    buckets = Buckets(unique_sketches)
    candidate_ids = Lookup.of(buckets.members.select("id").distinct(), "id")
    texts = materialize(
        candidate_ids.attach(docs, "text").select("id", "text").distinct(), "suspects"
    )
    groups = Lookup.of(_verify_pivot_pairs(buckets.with_pivots(texts), config), "id")
    tiles = buckets.tiles(groups, BLOCK_SHINGLES).join(
        unique_sketches.drop("load"), "id"
    )
    edges = _verify_tile_pairs(
        _prefilter_tiles(tiles, config).join(texts, "id"), config
    )

    components = connected_components(edges.union(groups.table).union(exact_edges))
    return (
        summarize(sketches, ["id"], "count(*) AS n_rows")
        .join(components, "id", "left")
        .selectExpr(
            "id AS doc_id",
            "coalesce(component_id, id) AS class_id",
            "component_id IS NULL AS kept",
            "n_rows",
        )
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row per cluster, with the smallest doc_id and all its columns. Rows with a null id are also kept."""
    clusters = near_duplicate_clusters(docs, config)
    duplicates = Lookup.of(
        clusters.filter("NOT kept OR n_rows > 1").select("doc_id", "kept"), "doc_id"
    )
    # Pack the input columns into a struct to avoid name collisions in the join.
    flagged = duplicates.attach(
        docs.select("doc_id", struct("*").alias("row")), "to_json(row)", "left"
    )
    unique_docs = flagged.filter("kept IS NULL").select("row.*")
    if duplicates.table.filter("kept").isEmpty():
        return unique_docs
    representatives = summarize(
        flagged.filter("kept"), ["doc_id"], "min_by(row, to_json(row)) AS row"
    )
    return unique_docs.union(representatives.select("row.*"))


def shingle_sets(
    scanner: Scanner, texts: list[str], shingle_words: int
) -> WeightedSets:
    """Return the shingle hashes and their counts for each text. Words are split on whitespace."""
    chars = scanner.characters(texts)
    words = scanner.words(chars, chars.visible)
    n_words = np.bincount(words.text, minlength=len(texts))
    text_idx, positions = expand_counts(
        np.where(n_words > 0, np.maximum(n_words - shingle_words + 1, 1), 0)
    )
    offsets = lengths_to_offsets(n_words)
    padded = np.append(words.hashes, np.zeros(shingle_words, np.uint64))
    first_word = offsets[text_idx] + positions
    text_end = offsets[text_idx + 1]
    shingles = padded[first_word]
    for step in range(1, shingle_words):
        shingles = combine_hashes(
            shingles, padded[first_word + step] * (first_word + step < text_end)
        )

    for start, length in zip(*find_runs(text_idx)):
        shingles[start : start + length].sort()
    starts, counts = find_runs(combine_hashes(shingles, text_idx))
    return WeightedSets(text_idx[starts], shingles[starts], counts, len(texts))


def _minhash_sketch(text: Column, config: SimilarityConfig) -> Column:
    """Compute a text's shingle count, its LSH bucket per band, and the low byte of each signature coordinate."""

    def make_sketcher():
        scanner = Scanner()
        hasher = DartMinHash(config.n_coordinates, config.seed)

        def sketch_batch(texts: pa.Array) -> pa.Array:
            sets = shingle_sets(scanner, to_strings(texts), config.shingle_words)
            signatures = hasher.signatures(sets)
            keys = np.arange(config.n_bands, dtype=np.uint64)
            for coordinates in np.hsplit(signatures, config.band_size):
                keys = combine_hashes(keys, coordinates)
            low_bytes = pa.array([row.tobytes() for row in signatures.astype(np.uint8)])
            return to_struct_array(
                {
                    "n_shingles": sets.totals(),
                    "buckets": from_matrix(keys.view(np.int64)),
                    "marks": low_bytes,
                }
            )

        return sketch_batch

    return_type = "STRUCT<n_shingles: BIGINT, buckets: ARRAY<BIGINT>, marks: BINARY>"
    return make_arrow_udf(
        make_sketcher, return_type, row_size=16 * config.n_coordinates
    )(text)


def _collapse_exact_duplicates(sketches: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return one sketch per distinct non-blank text, keyed by its smallest id, and edges from duplicates to that id."""
    sketch_cols = ["n_shingles", "buckets", "marks"]
    deduplicated = materialize(
        summarize(sketches, ["digest", *sketch_cols], "min(id) AS id", "count(*) AS n"),
        "distinct",
    )
    duplicates = Lookup.of(
        deduplicated.filter("n > 1").selectExpr("digest", "id AS other"), "digest"
    )
    unique_sketches = deduplicated.filter("n_shingles > 0").selectExpr(
        "id", *sketch_cols, f"n_shingles + {_TEXT_OVERHEAD} AS load"
    )
    return (
        unique_sketches,
        duplicates.attach(sketches["digest", "id"], "id")["id", "other"],
    )


def _verify_pivot_pairs(pairs: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return the (id, pivot) pairs whose exact similarity meets the threshold."""

    def make_verifier():
        scanner = Scanner()

        def verify_batch(texts: pa.Array, pivot_texts: pa.Array) -> pa.Array:
            jaccard = _WeightedJaccard(
                shingle_sets(
                    scanner,
                    to_strings(texts) + to_strings(pivot_texts),
                    config.shingle_words,
                )
            )
            similarities = [
                jaccard.similarities(row, np.array([row + len(texts)]))
                for row in range(len(texts))
            ]
            return pa.array(np.concatenate(similarities) >= config.threshold)

        return verify_batch

    is_similar = make_arrow_udf(make_verifier, "BOOLEAN")(col("text"), col("center"))
    return pairs.withColumn("alike", is_similar).filter("alike").select("id", "pivot")


def _prefilter_tiles(tiles: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Keep the tile members that may have a near-duplicate in their tile, based on length and signature agreement."""
    k = config.n_coordinates
    threshold = config.threshold
    min_matches = k * threshold - _DEVIATIONS * (k * threshold * (1 - threshold)) ** 0.5
    columns = [column.split()[0] for column in _TILE_MEMBER_SCHEMA.split(", ")]

    def filter_tile(tile: pa.RecordBatch) -> list[np.ndarray] | None:
        left, right, pair_mask = candidate_pairs(tile)
        sizes = tile["n_shingles"].to_numpy()
        pair_mask &= (
            np.minimum.outer(sizes[left], sizes[right])
            / np.maximum.outer(sizes[left], sizes[right])
            >= threshold
        )
        if not pair_mask.any():
            return None
        pair_mask &= is_first_shared_band(tile, left, right)
        low_bytes = np.frombuffer(
            b"".join(tile["marks"].to_pylist()), np.uint8
        ).reshape(len(tile), k)
        keep_mask = np.zeros(len(tile), bool)
        for row in np.flatnonzero(pair_mask.any(axis=1)):
            candidates = right[pair_mask[row]]
            likely_duplicates = candidates[
                (low_bytes[candidates] == low_bytes[left[row]]).sum(
                    axis=1, dtype=np.int32
                )
                >= min_matches
            ]
            keep_mask[likely_duplicates] = True
            keep_mask[left[row]] |= len(likely_duplicates) > 0
        return (
            [tile[name].to_numpy(zero_copy_only=False)[keep_mask] for name in columns]
            if keep_mask.any()
            else None
        )

    return map_tiles(tiles, lambda: filter_tile, _TILE_MEMBER_SCHEMA)


def _verify_tile_pairs(tiles: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Verify candidate pairs by exact similarity and return a spanning forest of each tile's near-duplicates."""

    def make_comparator() -> TileComparator:
        scanner = Scanner()

        def find_edges(tile: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
            left, right, pair_mask = candidate_pairs(tile)
            jaccard = _WeightedJaccard(
                shingle_sets(scanner, to_strings(tile["text"]), config.shingle_words)
            )
            group_ids = tile["group_id"].to_numpy()
            merged_ids = group_ids.copy()
            for row, row_mask in zip(left, pair_mask):
                candidates = right[row_mask & (merged_ids[right] != merged_ids[row])]
                matches = candidates[
                    jaccard.similarities(row, candidates) >= config.threshold
                ]
                if len(matches):
                    merged_ids[np.isin(merged_ids, merged_ids[matches])] = merged_ids[
                        row
                    ]
            return spanning_edges(group_ids, merged_ids)

        return find_edges

    return map_tiles(tiles, make_comparator, EDGE_SCHEMA)


class _WeightedJaccard:
    """Computes exact weighted Jaccard similarities between non-empty sets."""

    def __init__(self, sets: WeightedSets) -> None:
        distinct, self._numbers = np.unique(sets.elements, return_inverse=True)
        self._weights = sets.weights
        self._bounds = sets.bounds()
        self._totals = sets.totals()
        self._spread = np.zeros(len(distinct), sets.weights.dtype)

    def similarities(self, query_idx: int, candidates: np.ndarray) -> np.ndarray:
        query_slice = slice(self._bounds[query_idx], self._bounds[query_idx + 1])
        candidate_idx, positions = expand_counts(
            self._bounds[candidates + 1] - self._bounds[candidates]
        )
        positions += self._bounds[candidates][candidate_idx]
        self._spread[self._numbers[query_slice]] = self._weights[query_slice]
        min_weights = np.minimum(
            self._spread[self._numbers[positions]], self._weights[positions]
        )
        self._spread[self._numbers[query_slice]] = 0
        intersection = np.bincount(candidate_idx, min_weights, len(candidates))
        return intersection / (
            self._totals[query_idx] + self._totals[candidates] - intersection
        )
