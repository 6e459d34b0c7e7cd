"""Arrow UDF helpers for running NumPy code on Spark columns with bounded memory."""

import uuid
from collections.abc import Callable, Iterator, Mapping
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col

from turnwise.llm.text import lengths_to_offsets, find_runs
from turnwise.operators.frames import limit_arrow_batch_size

# Text bytes or array elements processed per slice. Small enough to fit in the CPU cache.
SLICE_SIZE = 1 << 18


def make_arrow_udf(
    setup: Callable[[], Callable[..., pa.Array]], return_type: str, row_size: int = 1
) -> Callable[..., Column]:
    """Create a Spark UDF from a function on Arrow arrays, which ``setup`` builds once per task.

    The function receives slices of whole rows totaling about ``SLICE_SIZE``, measured as the length of the first
    argument plus ``row_size`` per row. Task memory therefore scales with the longest text, not the partition size.
    """

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        batch_fn = None
        for batch in batches:
            batch_fn = batch_fn or setup()
            for start, end in pairwise(_slice_bounds(batch.field(0), row_size)):
                yield batch_fn(*batch[start:end].flatten())

    limit_arrow_batch_size(SparkSession.active())
    # Mark as nondeterministic so the optimizer doesn't duplicate the call in every filter and field using its result.
    udf = arrow_udf(process_batches, return_type).asNondeterministic()
    return lambda *columns: udf(
        F.struct(*(column.alias(f"c{i}") for i, column in enumerate(columns)))
    )


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add a struct's fields as top-level columns, replacing existing columns with the same names."""
    temp_col = temp_column_name()
    nested = df.withColumn(temp_col, struct)
    return nested.withColumns(
        {
            field: col(temp_col)[field]
            for field in nested.schema[temp_col].dataType.names
        }
    ).drop(temp_col)


def temp_column_name() -> str:
    """Return a unique temporary column name that won't collide with the caller's columns."""
    return f"c{uuid.uuid4().hex}"


def to_struct_array(fields: Mapping[str, np.ndarray | pa.Array]) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), names=list(fields))


def to_list_array(
    values: np.ndarray | pa.Array, row_idx: np.ndarray, n_rows: int
) -> pa.ListArray:
    """Group values into one list per row. The values must already be sorted by ``row_idx``."""
    return pa.ListArray.from_arrays(
        lengths_to_offsets(np.bincount(row_idx, minlength=n_rows)).astype(np.int32),
        values,
    )


def _slice_bounds(column: pa.Array, row_size: int) -> list[int]:
    length_fn = (
        pc.list_value_length if pa.types.is_nested(column.type) else pc.binary_length
    )
    offsets = lengths_to_offsets(length_fn(column).fill_null(0).to_numpy() + row_size)[
        :-1
    ]
    return [*find_runs(offsets // SLICE_SIZE)[0].tolist(), len(column)]
