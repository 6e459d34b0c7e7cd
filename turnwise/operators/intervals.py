"""Binned range joins on time intervals.

Each interval is exploded into the short time bins it overlaps, and rows are equi-joined on recording and
bin. This distributes a long recording across many tasks and compares only rows that are close in time.

A pair is emitted in the bin where its overlap starts, which is where one of the two intervals starts. Long
intervals are therefore exploded only into bins where some row starts, so their length adds no cost.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit, pmod

from turnwise.operators.frames import explode_range
from turnwise.session import run_concurrently
from turnwise.storage.scratch import checkpoint

BIN_MS = 16_000

_FIRST = f"(start_ms DIV {BIN_MS})"
_LAST = f"((end_ms - 1) DIV {BIN_MS})"

# An interval is long if it spans more bins than a coarse bin holds. Long intervals are joined to start bins by coarse
# bin. Coarse bin ids wrap modulo ``_CIRCLE``, which caps the number of coarse bins per interval.
_COARSE_CELLS, _CIRCLE = 256, 1024
_IS_LONG = f"{_LAST} - {_FIRST} > {_COARSE_CELLS}"


def join_overlapping(
    left: DataFrame, right: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join rows of the same recording that overlap by at least a millisecond, emitting each pair once.

    Both sides need recording_id, start_ms and end_ms. Right-side columns are prefixed with ``other_``, and the
    overlap runs from ``shared_start_ms`` to ``shared_end_ms``. ``how="left"`` is intended for left rows that fall
    in a single bin, such as points in time. Each side is read more than once; see ``materialize_join_inputs``.
    """
    intervals = left["recording_id", "start_ms", "end_ms"].union(
        right["recording_id", "start_ms", "end_ms"]
    )
    start_bins = intervals.selectExpr("recording_id", f"{_FIRST} AS cell").distinct()
    has_long_spans = intervals.filter(_IS_LONG).count() > 0
    left_binned, right_binned = (
        (
            _explode_to_pruned_bins(df, start_bins)
            if has_long_spans
            else _explode_to_bins(df)
        )
        for df in (left, right)
    )
    right_binned = right_binned.toDF(
        *(f"other_{name}" for name in right_binned.columns)
    )
    overlap_start = "greatest(start_ms, other_start_ms)"
    overlap_end = "least(end_ms, other_end_ms)"
    join_condition = f"recording_id = other_recording_id AND cell = other_cell AND cell = {overlap_start} DIV {BIN_MS}"
    return left_binned.join(
        right_binned, expr(f"{join_condition} AND {overlap_start} < {overlap_end}"), how
    ).selectExpr(
        "* EXCEPT (cell, other_cell, other_recording_id)",
        f"{overlap_start} AS shared_start_ms",
        f"{overlap_end} AS shared_end_ms",
    )


def materialize_join_inputs(*dfs: DataFrame) -> list[DataFrame]:
    """Checkpoint expensive join inputs concurrently to avoid recomputing them."""
    return run_concurrently(
        dfs[0].sparkSession, *(partial(checkpoint, df) for df in dfs)
    )


def _explode_to_bins(spans: DataFrame) -> DataFrame:
    return explode_range(spans, _FIRST, _LAST, "cell")


def _explode_to_pruned_bins(spans: DataFrame, start_bins: DataFrame) -> DataFrame:
    first = f"{_FIRST} DIV {_COARSE_CELLS}"
    last = f"{_LAST} DIV {_COARSE_CELLS}"
    coarse_binned = explode_range(
        spans.filter(_IS_LONG),
        first,
        f"least({last}, {first} + {_CIRCLE - 1})",
        "coarse",
    )
    keyed_spans = coarse_binned.withColumn("coarse", pmod("coarse", lit(_CIRCLE)))
    keyed_starts = start_bins.selectExpr(
        "*", f"pmod(cell DIV {_COARSE_CELLS}, {_CIRCLE}) AS coarse"
    )
    long_spans = keyed_spans.join(keyed_starts, ["recording_id", "coarse"]).filter(
        f"cell BETWEEN {_FIRST} AND {_LAST}"
    )
    return _explode_to_bins(spans.filter(f"NOT {_IS_LONG}")).unionByName(
        long_spans.drop("coarse")
    )
