"""Joins and grouping on skewed keys."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, desc

from turnwise.operators.frames import summarize
from turnwise.storage.scratch import scratch_folder

# Maximum size of a lookup table to broadcast, in uncompressed bytes.
BROADCAST_BYTES = 32 << 20

# A hot key gets one salt value per ROWS_PER_SALT rows. Only the most frequent keys are salted: any key past
# that cap holds less than 0.1% of the rows and is joined unsalted.
ROWS_PER_SALT = 10_000
_MAX_SALTS = 4096
_MAX_SALTED_KEYS = 1000


@dataclass(frozen=True)
class Lookup:
    """A materialized lookup table with one row per join key and a known size in bytes."""

    table: DataFrame
    key: Sequence[str]
    n_bytes: int

    @staticmethod
    def of(table: DataFrame, *key: str) -> Lookup:
        """Write the table to the scratch folder without compression or dictionary encoding to measure its raw size."""
        spark = table.sparkSession
        folder = scratch_folder(spark, "lookup")
        table.write.option("parquet.enable.dictionary", False).parquet(
            folder.uri, compression="none"
        )
        return Lookup(
            spark.read.schema(table.schema).parquet(folder.uri), key, folder.size()
        )

    @property
    def is_small(self) -> bool:
        return self.n_bytes <= BROADCAST_BYTES

    def narrow(self, rows: DataFrame) -> DataFrame:
        """Prefilter ``rows`` with a broadcast semi join, or return them unchanged if the join would need a shuffle."""
        return (
            rows.join(broadcast(self.table), list(self.key), "left_semi")
            if self.is_small
            else rows
        )

    def attach(
        self,
        rows: DataFrame,
        salt_by: str,
        how: str = "inner",
        log: DataFrame | None = None,
    ) -> DataFrame:
        """Join the table to ``rows``, using a broadcast join if it is small and ``salted_join`` otherwise."""
        if self.is_small:
            return rows.join(broadcast(self.table), list(self.key), how)
        return salted_join(rows, self.table, list(self.key), salt_by, how, log)


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    key: list[str],
    salt_by: str,
    how: str = "inner",
    log: DataFrame | None = None,
    strategy: str = "merge",
) -> DataFrame:
    """Perform a salted ``inner`` or ``left`` shuffle join to a table with one row per join key.

    Hot keys are spread across tasks by a hash of ``salt_by``, and only their rows in ``table`` are
    replicated. If ``rows`` is expensive to compute, pass its source as ``log`` to count key frequencies
    there instead. ``strategy`` is the join hint applied to ``rows``.
    """
    key_counts = (rows if log is None else log).groupBy(*key).count()
    hot_keys = (
        key_counts.filter(f"count > {ROWS_PER_SALT}")
        .orderBy(desc("count"))
        .limit(_MAX_SALTED_KEYS)
    )
    n_salts = f"least(ceil(count / {ROWS_PER_SALT}), {_MAX_SALTS}) AS n_salts"
    salt_counts = hot_keys.selectExpr(*key, n_salts).toArrow()
    if not salt_counts.num_rows:
        return rows.hint(strategy).join(table, key, how)

    salt_counts_df = broadcast(rows.sparkSession.createDataFrame(salt_counts))
    salted = rows.join(salt_counts_df, key, "left").selectExpr(
        "* EXCEPT (n_salts)", f"pmod(xxhash64({salt_by}), coalesce(n_salts, 1)) AS salt"
    )
    replicated = table.join(salt_counts_df, key, "left").selectExpr(
        "* EXCEPT (n_salts)", "explode(sequence(0L, coalesce(n_salts, 1) - 1)) AS salt"
    )
    return salted.hint(strategy).join(replicated, [*key, "salt"], how).drop("salt")


def shard_count(n_rows: str, rows_per_shard: int) -> str:
    """Build the SQL expression for the number of shards ``shard_groups`` uses for a group of ``n_rows`` rows."""
    return f"(({n_rows} + {rows_per_shard - 1}) DIV {rows_per_shard})"


def shard_groups(
    rows: DataFrame, group_col: str, row_id: str, rows_per_shard: int
) -> DataFrame:
    """Split groups into shards of about ``rows_per_shard`` rows: group key, shard, members (sorted by ``row_id``).

    This lets numeric code process whole shards while spreading large groups across tasks.
    """
    shard_counts = summarize(
        rows, [group_col], f"{shard_count('count(*)', rows_per_shard)} AS n_shards"
    )
    with_shard_counts = Lookup.of(
        shard_counts.filter("n_shards > 1"), group_col
    ).attach(rows, row_id, "left")
    fields = [
        row_id,
        *(name for name in rows.columns if name not in (group_col, row_id)),
    ]
    return summarize(
        with_shard_counts,
        [group_col, f"pmod(xxhash64({row_id}), coalesce(n_shards, 1)) AS shard"],
        f"sort_array(collect_list(struct({', '.join(fields)}))) AS members",
    )
