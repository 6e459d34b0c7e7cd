"""Sum numeric vectors, such as gradients, across all partitions of a DataFrame."""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

from turnwise.operators.frames import from_matrix, split_batches, to_matrix

# Above this partition count, partial sums are combined in a second stage (tree aggregation) before collection.
FAN_IN = 64

BatchAggregator = Callable[[pa.RecordBatch], np.ndarray]


class VectorSums:
    """Computes repeated sums over a materialized table. Each call is one Spark job that collects a few partial sums."""

    def __init__(self, rows: DataFrame, max_rows: int = 4096) -> None:
        self._rows, self._max_rows = rows, max_rows
        self._n_partitions = rows.rdd.getNumPartitions()

    def __call__(
        self, aggregator: BatchAggregator, shape: tuple[int, ...]
    ) -> np.ndarray:
        """Apply ``aggregator`` to batches of at most ``max_rows`` rows and sum the resulting arrays of ``shape``."""
        partial_sums = _sum_partitions(self._rows, aggregator, self._max_rows)
        if self._n_partitions > FAN_IN:
            repartitioned = partial_sums.repartition(
                math.isqrt(self._n_partitions), spark_partition_id()
            )
            partial_sums = _sum_partitions(
                repartitioned,
                lambda batch: to_matrix(batch["total"]).sum(axis=0),
                FAN_IN,
            )
        totals = partial_sums.toArrow()["total"].combine_chunks()
        return (
            to_matrix(totals).sum(axis=0).reshape(shape)
            if len(totals)
            else np.zeros(shape)
        )


def _sum_partitions(
    rows: DataFrame, aggregator: BatchAggregator, max_rows: int
) -> DataFrame:
    def sum_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(aggregator(batch) for batch in split_batches(batches, max_rows))
        if isinstance(total, np.ndarray):
            yield pa.record_batch([from_matrix(total.reshape(1, -1))], names=["total"])

    return rows.mapInArrow(sum_batches, "total ARRAY<DOUBLE>")
