"""Align predicted segments with transcripts, manual annotations and other segments using interval joins."""

from pyspark.sql import DataFrame

from turnwise.operators.frames import summarize
from turnwise.operators.intervals import materialize_join_inputs, join_overlapping
from turnwise.storage.scratch import checkpoint

_OVERLAP_MS = "shared_end_ms - shared_start_ms"


def label_instants(df: DataFrame, time_expr: str, segments: DataFrame) -> DataFrame:
    """Assign each distinct row the label of the segment containing ``time_expr``, or null if there is none.

    If segments overlap, use the one with the latest start time.
    """
    points = df.selectExpr(
        "*", f"{time_expr} AS start_ms", f"{time_expr} + 1 AS end_ms"
    )
    joined = join_overlapping(
        *materialize_join_inputs(points, segments.filter("label IS NOT NULL")), "left"
    )
    latest_label_expr = (
        "max_by(other_label, struct(other_start_ms, other_first_id)) AS label"
    )
    return summarize(joined, df.columns, latest_label_expr)


def match_annotations(monologues: DataFrame, segments: DataFrame) -> DataFrame:
    """Compute each speaker's annotated duration and how much is labeled correctly, mislabeled or unlabeled."""
    monologues, segments = materialize_join_inputs(
        monologues["recording_id", "label", "start_ms", "end_ms"], segments
    )
    durations = monologues.selectExpr(
        "label", "'annotated' AS kind", "end_ms - start_ms AS ms"
    )
    kind_expr = "CASE WHEN other_label IS NULL THEN 'unlabeled' WHEN other_label = label THEN 'right' ELSE 'wrong' END"
    overlaps = join_overlapping(monologues, segments).selectExpr(
        "label", kind_expr, _OVERLAP_MS
    )
    return _sum_duration_by_kind(
        durations.union(overlaps), "label", "annotated", "right", "wrong", "unlabeled"
    )


def compare_modes(turn_segments: DataFrame, window_segments: DataFrame) -> DataFrame:
    """Compute, per recording, the duration labeled by each mode and the agreement rate where they overlap."""
    columns = ["recording_id", "label", "start_ms", "end_ms"]
    segments = checkpoint(
        turn_segments.filter("label IS NOT NULL")
        .selectExpr(*columns, "'turn' AS kind")
        .union(window_segments.selectExpr(*columns, "'window'"))
    )
    durations = segments.selectExpr("recording_id", "kind", "end_ms - start_ms AS ms")
    overlaps = join_overlapping(
        segments.filter("kind = 'turn'"), segments.filter("kind = 'window'")
    ).selectExpr(
        "recording_id", "IF(label = other_label, 'agree', 'disagree')", _OVERLAP_MS
    )
    totals = _sum_duration_by_kind(
        durations.union(overlaps), "recording_id", "turn", "window", "agree", "disagree"
    )
    return totals.selectExpr(
        "*", "try_divide(agree_ms, agree_ms + disagree_ms) AS agreement"
    )


def _sum_duration_by_kind(
    durations: DataFrame, group_col: str, *kinds: str
) -> DataFrame:
    return summarize(
        durations,
        [group_col],
        *(f"sum(IF(kind = '{kind}', ms, 0)) AS {kind}_ms" for kind in kinds),
    )
