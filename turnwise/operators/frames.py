"""DataFrame helpers shared across the library."""

import sys
from collections.abc import Callable, Iterator, Mapping, Sequence
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

# Maximum array length in the inner explode of ``explode_range``.
_RANGE_STEP = 65_536

_MAX_MATRIX_ELEMENTS = 4_000_000

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 << 20


def summarize(df: DataFrame, group_by: Sequence[str], *aggregates: str) -> DataFrame:
    """Apply ``groupBy(...).agg(...)`` with SQL expressions."""
    return df.groupBy(*map(expr, group_by)).agg(*map(expr, aggregates))


def over(partition_by: Sequence[str], order_by: str = "") -> str:
    """Build the SQL ``OVER`` clause for a window function."""
    partition_clause = f"PARTITION BY {', '.join(partition_by)}" if partition_by else ""
    return f"OVER ({partition_clause} {f'ORDER BY {order_by}' if order_by else ''})"


def require_columns(
    df: DataFrame, required_cols: Sequence[str], dataset_name: str
) -> None:
    """Fail fast with a ``ValueError`` if any required column is missing."""
    missing = [name for name in required_cols if name not in df.columns]
    if missing:
        raise ValueError(
            f"{dataset_name} lacks the required column(s) {', '.join(missing)}"
        )


def explode_range(df: DataFrame, first: str, last: str, output_col: str) -> DataFrame:
    """Emit one row per integer from ``first`` to ``last`` inclusive, dropping rows whose range is empty.

    The range is exploded in two steps, so a very long range never has to fit in a single array.
    """
    subranges = df.filter(f"{first} <= {last}").selectExpr(
        "*",
        f"explode(sequence(bigint({first}), bigint({last}), {_RANGE_STEP}L)) AS range_start",
    )
    sequence_expr = (
        f"sequence(range_start, least(range_start + {_RANGE_STEP - 1}, {last}))"
    )
    return subranges.selectExpr(
        "* EXCEPT (range_start)", f"explode({sequence_expr}) AS {output_col}"
    )


def map_columns(
    df: DataFrame,
    input_cols: Sequence[str],
    output_schema: str,
    make_batch_fn: Callable[[], Callable[[pa.RecordBatch], Sequence[pa.Array]]],
    max_rows: int = sys.maxsize,
) -> DataFrame:
    """Replace ``input_cols`` with the columns in ``output_schema``, computed on Arrow batches.

    ``make_batch_fn`` runs once per task and returns the function that maps a batch to the new columns.
    Each batch holds a few megabytes of input; set ``max_rows`` if processing a row needs far more memory.
    """
    passthrough_fields = [field for field in df.schema if field.name not in input_cols]
    schema = StructType([*passthrough_fields, *StructType.fromDDL(output_schema)])
    names = schema.names

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batch_fn = make_batch_fn()
        for batch in split_batches(batches, max_rows):
            yield pa.record_batch(
                [
                    *(batch[field.name] for field in passthrough_fields),
                    *batch_fn(batch),
                ],
                names=names,
            )

    limit_arrow_batch_size(df.sparkSession)
    return df.mapInArrow(map_batches, schema)


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches sent to Python at a few megabytes, unless the session already sets a limit."""
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)


def split_batches(
    batches: Iterator[pa.RecordBatch], max_rows: int
) -> Iterator[pa.RecordBatch]:
    """Split the input into non-empty batches of at most ``max_rows`` rows."""
    for batch in batches:
        for offset in range(0, batch.num_rows, max_rows):
            yield batch.slice(offset, min(max_rows, batch.num_rows - offset))


def max_rows_per_batch(values_per_row: int) -> int:
    """Return the number of rows that fit within the per-task matrix size limit, at least 1."""
    return max(_MAX_MATRIX_ELEMENTS // values_per_row, 1)


def to_matrix(vectors: pa.Array) -> np.ndarray:
    """Convert an Arrow column of equal-length arrays to a float64 matrix."""
    return vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)


def from_matrix(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow column with one array per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def create_local_dataframe(
    spark: SparkSession, records: Sequence[Mapping[str, Any]], schema: str
) -> DataFrame:
    """Create a DataFrame from a few records, such as training metrics, without requiring a Python worker."""
    struct_type = StructType.fromDDL(schema)
    columns = {name: [record[name] for record in records] for name in struct_type.names}
    return spark.createDataFrame(pa.table(columns) if records else [], struct_type)
