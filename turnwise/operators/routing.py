"""Map-side joins to large rows, such as recordings, even when the lookup table is too big to broadcast."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    explode_outer,
    lit,
    pmod,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType

from turnwise.operators.skew import Lookup
from turnwise.storage.scratch import scratch_folder

LOOKUP_SHARD_BYTES = 4 << 20


def map_side_left_join(df: DataFrame, lookup: Lookup) -> DataFrame:
    """Left-join a lookup with an integer key and one value column, without shuffling the rows of ``df``.

    A small lookup is broadcast. A large one is written to shared scratch storage, sharded by the input file
    that contains each key, and the task that scans a file reads the matching shard.
    """
    key_col, value_col = lookup.table.columns
    if lookup.is_small:
        return df.join(broadcast(lookup.table), key_col, "left")

    shard_expr = pmod(
        xxhash64(_origin(df, key_col)),
        lit(math.ceil(lookup.n_bytes / LOOKUP_SHARD_BYTES)),
    )
    scratch_dir = scratch_folder(df.sparkSession, "portions")
    sharded_lookup = lookup.table.join(
        df.select(key_col, shard_expr.alias("portion")).distinct(), key_col
    )
    sharded_lookup.hint("rebalance", "portion").write.partitionBy("portion").parquet(
        scratch_dir.uri
    )
    root = scratch_dir.for_tasks()
    schema = to_arrow_schema(lookup.table.schema)

    def fetch_values(shard_ids: pa.Array, keys: pa.Array) -> pa.Array:
        matches = [schema.empty_table()]
        for shard_dir in (
            root / f"portion={shard_id}" for shard_id in shard_ids.unique().to_pylist()
        ):
            for filename in sorted(
                entry.name
                for entry in shard_dir.entries()
                if entry.name.endswith(".parquet")
            ):
                table = pq.read_table(
                    pa.BufferReader(shard_dir.read_bytes(filename))
                ).cast(schema)
                matches.append(table.filter(pc.is_in(table[key_col], keys)))
        table = pa.concat_tables(matches).sort_by(key_col)
        probe_keys = keys.fill_null(0).to_numpy()
        is_valid = keys.is_valid().to_numpy(zero_copy_only=False)
        starts, ends = (
            np.searchsorted(table[key_col].to_numpy(), probe_keys, side) * is_valid
            for side in ("left", "right")
        )
        values = (
            table[value_col]
            .take(np.concatenate([*map(np.arange, starts, ends)]))
            .combine_chunks()
        )
        return pa.ListArray.from_arrays(
            np.cumsum([0, *(ends - starts)], dtype=np.int32), values
        )

    lookup_udf = arrow_udf(
        fetch_values, ArrayType(lookup.table.schema[value_col].dataType)
    )
    join_key = col(key_col).cast(lookup.table.schema[key_col].dataType)
    return df.withColumn(value_col, lookup_udf(shard_expr, join_key)).withColumn(
        value_col, explode_outer(value_col)
    )


def _origin(df: DataFrame, key_col: str) -> Column:
    """Return the column to shard by: the source file path, or the join key if ``df`` is not from a file scan."""
    try:
        return df.metadataColumn("_metadata")["file_path"]
    except AnalysisException:
        return col(key_col)
