"""Conversation dynamics: speaking time, speaker transitions and crosstalk."""

from pyspark.sql import DataFrame

from turnwise.functions.names import speaker_folder
from turnwise.operators.frames import over, summarize
from turnwise.operators.intervals import join_overlapping
from turnwise.operators.segments import with_previous_segment


def time_per_speaker(segments: DataFrame) -> DataFrame:
    """Compute segment count, speaking time, longest segment and speaking share per recording and speaker.

    The share's denominator includes unlabeled segments.
    """
    totals = summarize(
        segments,
        ["recording_id", "label"],
        "count(*) AS n_segments",
        "sum(end_ms - start_ms) AS speaking_ms",
        "max(end_ms - start_ms) AS longest_ms",
    )
    share_expr = f"try_divide(speaking_ms, sum(speaking_ms) {over(['recording_id'])}) AS speaking_share"
    return totals.selectExpr("*", share_expr).filter("label IS NOT NULL")


def transitions(segments: DataFrame) -> DataFrame:
    """Compute transition, interruption and recording counts and the mean gap for each ordered speaker pair."""
    speaker_changes = with_previous_segment(
        segments.filter("label IS NOT NULL")
    ).filter("previous.label <> label")
    return summarize(
        speaker_changes,
        ["previous.label AS from_label", "label AS to_label"],
        "count(*) AS n_transitions",
        "count_if(start_ms < previous.end_ms) AS n_interruptions",
        "count(DISTINCT recording_id) AS n_recordings",
        "avg(start_ms - previous.end_ms) AS mean_gap_ms",
    )


def find_crosstalk(turns: DataFrame) -> DataFrame:
    """Return overlapping pairs of valid turns from different speakers, with their overlap interval."""
    speaker_turns = turns.filter("speaker IS NOT NULL").selectExpr(
        "turn_id",
        "recording_id",
        "start_ms",
        "end_ms",
        f"{speaker_folder('speaker')} AS speaker",
    )
    pairs = join_overlapping(speaker_turns, speaker_turns).filter(
        "turn_id < other_turn_id AND speaker <> other_speaker"
    )
    return pairs.selectExpr(
        "turn_id",
        "other_turn_id",
        "recording_id",
        "shared_start_ms AS start_ms",
        "shared_end_ms AS end_ms",
    )


def label_clusters(turns: DataFrame) -> DataFrame:
    """Assign each diarizer cluster the voted label with the most speaking time, and count turns that disagree."""
    label_totals = summarize(
        turns.filter("speaker IS NOT NULL"),
        ["recording_id", f"{speaker_folder('speaker')} AS cluster_name", "label"],
        "count(*) AS n",
        "sum(end_ms - start_ms) AS ms",
    )
    clusters = summarize(
        label_totals,
        ["recording_id", "cluster_name"],
        "sum(n) AS n_turns",
        "sum(ms) AS total_ms",
        "sum(n) FILTER (WHERE label IS NOT NULL) AS n_named",
        "min(struct(-ms AS cost, label, n)) FILTER (WHERE label IS NOT NULL) AS best",
    )
    return clusters.selectExpr(
        "* EXCEPT (n_named, best)",
        "best.label",
        "coalesce(-best.cost, 0) AS label_ms",
        "coalesce(n_named - best.n, 0) AS n_dissenting",
    )
