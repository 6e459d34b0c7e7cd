"""Exact row numbering within groups of any size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, spark_partition_id

from turnwise.operators.frames import over
from turnwise.storage.scratch import checkpoint

# Maximum group size to sort and number in a single task.
ROWS_PER_SORT = 100_000


def with_position(df: DataFrame, group_by: Sequence[str], order_by: str) -> DataFrame:
    """Add a zero-based ``position`` ordered by the ``order_by`` column, which must be unique within each group.

    Counts the groups first and uses a plain window function if they are all small.
    """
    if df.groupBy(*group_by).count().filter(f"count > {ROWS_PER_SORT}").isEmpty():
        return df.selectExpr(
            "*", f"row_number() {over(group_by, order_by)} - 1L AS position"
        )
    join_keys = [*group_by, order_by]
    return df.join(
        positions_by_range(df.select(*join_keys), group_by, order_by), join_keys
    )


def positions_by_range(
    keys: DataFrame, group_by: Sequence[str], order_by: str
) -> DataFrame:
    """Add ``position`` by range-partitioning the keys and adding cumulative offsets to per-partition row numbers."""
    # Range boundaries are sampled. Checkpoint so that both uses below see the same partitioning.
    partitioned = checkpoint(
        keys.repartitionByRange(*group_by, order_by).withColumn(
            "part", spark_partition_id()
        )
    )
    partition_cols = [*group_by, "part"]
    offsets = (
        partitioned.groupBy(*partition_cols)
        .count()
        .selectExpr(
            *partition_cols, f"sum(count) {over(group_by, 'part')} - count AS skip"
        )
    )
    # Only a partition's first group can continue from an earlier one, so this broadcasts at most one row per partition.
    nonzero_offsets = broadcast(offsets.filter("skip > 0"))
    return partitioned.join(nonzero_offsets, partition_cols, "left").selectExpr(
        *group_by,
        order_by,
        f"coalesce(skip, 0) + row_number() {over(partition_cols, order_by)} - 1 AS position",
    )
