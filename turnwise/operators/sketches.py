"""Single-pass approximate aggregations using mergeable sketches. Only the sketches are shuffled."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from turnwise.functions.literals import double_literal
from turnwise.functions.numbers import finite
from turnwise.operators.frames import summarize
from turnwise.settings import CONFIDENCE_THRESHOLD

# A quantile's relative rank error is at most 1 / _RANK_ACCURACY.
_RANK_ACCURACY = 2000

# HyperLogLog with 2**14 registers has a standard error of 0.8 %.
_HLL_BITS = 14


def quantiles(
    df: DataFrame,
    value_col: str,
    percentiles: Sequence[int],
    count_alias: str,
    *group_cols: str,
) -> DataFrame:
    """Return a column's approximate percentiles, one row per group and ``pct``, with its exact non-null count."""
    fractions = ", ".join(
        double_literal(percentile / 100) for percentile in percentiles
    )
    aggregated = summarize(
        df,
        group_cols,
        f"percentile_approx({value_col}, array({fractions}), {_RANK_ACCURACY}) AS estimates",
        f"count({value_col}) AS {count_alias}",
    )
    percentile_map = (
        f"map_from_arrays(array({', '.join(map(str, percentiles))}), estimates)"
    )
    return aggregated.selectExpr(
        *group_cols, f"explode({percentile_map}) AS (pct, {value_col})", count_alias
    )


def speaker_reach(
    scores: DataFrame, threshold: float = CONFIDENCE_THRESHOLD
) -> DataFrame:
    """Summarize each speaker's confident scores: approximate distinct recordings and turns, and latest score time."""
    return summarize(
        scores.filter(f"score >= {double_literal(threshold)} AND {finite('score')}"),
        ["label"],
        f"hll_sketch_estimate(hll_sketch_agg(recording_id, {_HLL_BITS})) AS n_recordings",
        f"hll_sketch_estimate(hll_sketch_agg(turn_id, {_HLL_BITS})) AS n_turns",
        "max(scored_at) AS last_scored_at",
    )
