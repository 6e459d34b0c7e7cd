"""Compare items within hash buckets of any size without materializing all pairs.

Most members of a large bucket are near-duplicates, so each item is first compared with a single well-connected
*pivot*, and those that match form the pivot's *group*. Only cross-group pairs then remain. These are partitioned
into *tiles* (pairs of bounded-size blocks), which are distributed across all tasks.
"""

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from turnwise.operators.frames import summarize
from turnwise.operators.skew import Lookup
from turnwise.storage.scratch import materialize

TILE_KEY = ("bucket", "tile_no")

ROWS_PER_SALT = 1000

TileComparator = Callable[[pa.RecordBatch], Sequence[np.ndarray] | None]


class Buckets:
    """Hash buckets with more than one member, built from materialized items (id, load, buckets).

    ``buckets`` holds one 64-bit key per band, and ``load`` is the amount of block capacity an item uses.
    """

    def __init__(self, items: DataFrame) -> None:
        keys = items.selectExpr("id", "load", "posexplode(buckets) AS (band, bucket)")
        shared_buckets = summarize(keys, ["bucket"], "count(*) AS size").filter(
            "size > 1"
        )
        self.members = materialize(
            Lookup.of(shared_buckets, "bucket").attach(keys, "id"), "members"
        )

    def with_pivots(self, contents: DataFrame) -> DataFrame:
        """Return the (id, content) rows that have a pivot, adding its id as ``pivot`` and its content as ``center``.

        An item's pivot is the member of its buckets with the largest total bucket size (``reach``).
        """
        ranked = self.members.selectExpr(
            "bucket", "id", "sum(size) OVER (PARTITION BY id) AS reach"
        )
        candidates = Lookup.of(
            summarize(ranked, ["bucket"], "max(struct(reach, id)) AS best"), "bucket"
        )
        pivots = summarize(
            candidates.attach(self.members.select("bucket", "id"), "id"),
            ["id"],
            "max(best) AS best",
        )
        # Reach is an upper bound on the items assigned to a pivot, so this many salts keep each join key small.
        salt = f"pmod(xxhash64(id), ceil(best.reach / {ROWS_PER_SALT})) AS salt"
        pairs = materialize(
            pivots.filter("id <> best.id").selectExpr("id", "best.id AS pivot", salt),
            "pivots",
        )
        pivot_contents = (
            pairs.select("pivot", "salt")
            .distinct()
            .join(contents.toDF("pivot", "center"), "pivot")
        )
        return (
            pairs.join(contents, "id")
            .join(pivot_contents, ["pivot", "salt"])
            .drop("salt")
        )

    def tiles(self, groups: Lookup, capacity: int) -> DataFrame:
        """Assign items to tiles that cover each bucket's cross-group pairs, as defined by ``groups`` (id, pivot).

        Returns the columns bucket, tile_no, band, id, group_id, on_left and on_right. Each cross-group pair
        appears in exactly one tile of the bucket, with one item on each side. When a block is paired with
        itself, its items are on both sides. Blocks of a bucket's largest group are never paired with each other.
        """
        grouped = groups.attach(self.members, "bucket", "left").selectExpr(
            "bucket", "band", "id", "load", "coalesce(pivot, id) AS group_id"
        )
        group_loads = summarize(grouped, ["bucket", "group_id"], "sum(load) AS load")
        bucket_loads = summarize(
            group_loads,
            ["bucket"],
            "max(struct(load, group_id)) AS top",
            "sum(load) AS total",
        )
        layout = bucket_loads.filter("total > top.load").selectExpr(
            "bucket",
            f"if(total > {capacity}, top.group_id, NULL) AS main_group",
            f"if(total > {capacity}, ceil(top.load / {capacity}), 0) AS n_main",
            f"ceil((total - top.load) / {capacity}) AS n_rest",
        )
        block_expr = "if(group_id <=> main_group, n_rest + pmod(xxhash64(id), n_main), pmod(xxhash64(id), n_rest))"
        assigned = (
            Lookup.of(layout, "bucket")
            .attach(grouped, "id")
            .selectExpr("*", f"{block_expr} AS block")
        )
        paired = assigned.selectExpr(
            "*",
            "explode(sequence(0L, n_rest + if(block < n_rest, n_main, 0) - 1)) AS facing",
        )
        return paired.selectExpr(
            "bucket",
            "least(block, facing) * (n_rest + n_main) + greatest(block, facing) AS tile_no",
            "band",
            "id",
            "group_id",
            "block <= facing AS on_left",
            "block >= facing AS on_right",
        )


def map_tiles(
    df: DataFrame, make_comparator: Callable[[], TileComparator], schema: str
) -> DataFrame:
    """Apply a comparator, created once per task, to each tile. It returns column arrays, or None for no output.

    Most tiles have only two or three rows, so many tiles are sent to Python in a single Arrow batch.
    """
    names = StructType.fromDDL(schema).names

    def compare_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        compare = None
        for tiles in _iter_complete_tiles(batches):
            compare = compare or make_comparator()
            results = [
                columns for columns in map(compare, tiles) if columns is not None
            ]
            if results:
                yield pa.record_batch(
                    [np.concatenate(column) for column in zip(*results)], names=names
                )

    return (
        df.repartition(*TILE_KEY)
        .sortWithinPartitions(*TILE_KEY)
        .mapInArrow(compare_partition, schema)
    )


def candidate_pairs(tile: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a tile's left and right row indices, and a mask that selects each cross-group pair once."""
    on_left, on_right = (
        tile[side].to_numpy(zero_copy_only=False) for side in ("on_left", "on_right")
    )
    left = np.flatnonzero(on_left)
    right = np.flatnonzero(on_right)
    groups = tile["group_id"].to_numpy()
    predicate = np.less if on_left[0] and on_right[0] else np.not_equal
    return left, right, predicate(groups[left, None], groups[right])


def is_first_shared_band(
    tile: pa.RecordBatch, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return a mask of the pairs that share no bucket in an earlier band. Requires a ``buckets`` column."""
    keys = tile["buckets"].flatten().to_numpy().reshape(len(tile), -1)
    mask = np.ones((len(left), len(right)), bool)
    for band_keys in keys.T[: tile["band"][0].as_py()]:
        mask &= band_keys[left, None] != band_keys[right]
    return mask


def _iter_complete_tiles(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[list[pa.RecordBatch]]:
    pending = []
    for batch in batches:
        rows = pa.concat_batches([*pending, batch])
        keys = np.column_stack([rows[name].to_numpy() for name in TILE_KEY])
        offsets = [
            0,
            *(np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1).tolist(),
        ]
        yield [rows[start:end] for start, end in pairwise(offsets)]
        pending = [rows[offsets[-1] :]]
    if pending:
        yield pending
