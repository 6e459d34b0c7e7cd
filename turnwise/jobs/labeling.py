"""Label speaker segments from logged scores or directly from audio.

``diarize`` mode votes within diarized turns and keeps low-confidence turns with a null label. ``naive`` mode
scores fixed windows, which is faster, and leaves gaps where confidence is low. Both upsert into the ``segments``
table (recording_id, label, start_ms, end_ms, first_id, n_parts): a rerun replaces the segments of its input
recordings and leaves all others unchanged.
"""

from typing import Literal

from pyspark.sql import DataFrame

from turnwise.models.scoring import Classifier, score_audio
from turnwise.operators.audio import (
    PCM_COLUMNS,
    chunk_cuts,
    cut_spans,
    rebalance_cuts,
    window_and_rebalance,
    recording_formats,
    find_unusable_recordings,
)
from turnwise.operators.diarization import TurnDetector, diarize
from turnwise.operators.segments import (
    chunk_spans,
    invalid_turns,
    merge_adjacent_spans,
    valid_turns,
)
from turnwise.operators.voting import (
    label_if_confident,
    turn_segments,
    vote_vectors,
    window_segments,
)
from turnwise.session import run_concurrently
from turnwise.settings import CHUNK_LIMITS, CONFIDENCE_THRESHOLD, ChunkLimits
from turnwise.storage.folders import Location
from turnwise.storage.scratch import checkpoint
from turnwise.storage.tables import Output

Mode = Literal["diarize", "naive"]


def label_from_scores(
    scores: DataFrame,
    output: Location,
    mode: Mode = "diarize",
    turns: DataFrame | None = None,
    recordings: DataFrame | None = None,
    limits: ChunkLimits = CHUNK_LIMITS,
    threshold: float = CONFIDENCE_THRESHOLD,
) -> DataFrame:
    """Write and return segments built from turn scores and ``turns``, or from window scores and ``recordings``.

    Turns with invalid timestamps are written to the ``invalid_turns`` table.
    """
    out = Output.at(scores.sparkSession, output)
    if mode == "diarize" and turns is not None:
        return _write_segments(
            turn_segments(turns, scores, limits, threshold),
            turns,
            out,
            invalid_turns=invalid_turns(turns),
        )
    if mode == "naive" and recordings is not None:
        return _write_segments(
            window_segments(scores, recording_formats(recordings), limits, threshold),
            scores,
            out,
        )
    raise ValueError(
        f"Use mode 'diarize' with turns or mode 'naive' with recordings; got {mode!r}"
    )


def label_from_audio(
    recordings: DataFrame,
    classifier: Classifier,
    output: Location,
    mode: Mode = "diarize",
    turns: DataFrame | None = None,
    limits: ChunkLimits = CHUNK_LIMITS,
    threshold: float = CONFIDENCE_THRESHOLD,
    find_turns: TurnDetector = diarize,
) -> tuple[DataFrame, DataFrame]:
    """Run a classifier over recordings and return the segments along with the scored turns or windows.

    In ``diarize`` mode, ``find_turns`` is called if ``turns`` is not given. The ``paths`` table maps each
    recording_id to its file, and the ``problems`` table lists unusable recordings.
    """
    out = Output.at(recordings.sparkSession, output)
    paths = recordings.select("recording_id", "path")
    if mode == "naive":
        scored = checkpoint(_score_windows(recordings, classifier, limits, threshold))
        unreadable = scored.filter("length_ms IS NULL").selectExpr(
            "recording_id", "'audio_unreadable' AS status"
        )
        windows = scored.filter("start_ms IS NOT NULL").drop("length_ms")
        merged = merge_adjacent_spans(windows.filter("label IS NOT NULL"), "window_no")
        return (
            _write_segments(merged, scored, out, paths=paths, problems=unreadable),
            windows,
        )
    if mode != "diarize":
        raise ValueError(f"The mode must be 'diarize' or 'naive', got {mode!r}")
    if turns is None:
        turns = out.table("turns").replace(find_turns(recordings))
    scored = checkpoint(_score_turns(turns, recordings, classifier, limits, threshold))
    votes = scored.filter("turn_id IS NOT NULL")
    unreadable = scored.filter("turn_id IS NULL")
    reports = {
        "problems": find_unusable_recordings(recordings, unreadable, turns),
        "invalid_turns": invalid_turns(turns),
    }
    return (
        _write_segments(
            merge_adjacent_spans(votes, "turn_id"),
            recordings,
            out,
            paths=paths,
            **reports,
        ),
        votes,
    )


def with_segment_start(
    windows: DataFrame, segments: DataFrame, limits: ChunkLimits = CHUNK_LIMITS
) -> DataFrame:
    """Add ``segment_start_ms`` to each ``naive`` mode window, or null if the window is not part of a segment."""
    segment_windows = chunk_spans(
        segments.selectExpr("*", "start_ms AS segment_start_ms"), limits
    )
    join_keys = ["recording_id", "start_ms"]
    return windows.join(
        segment_windows.select(*join_keys, "segment_start_ms").hint("merge"),
        join_keys,
        "left",
    )


def _score_windows(
    recordings: DataFrame, classifier: Classifier, limits: ChunkLimits, threshold: float
) -> DataFrame:
    windows = window_and_rebalance(recordings, "recording_id", limits, keep_empty=True)
    cuts = windows.selectExpr(
        "recording_id",
        "chunk_no AS window_no",
        "start_ms",
        "end_ms",
        "length_ms",
        *PCM_COLUMNS,
    )
    label_expr = f"{label_if_confident('pred_label', 'score', threshold)} AS label"
    return score_audio(cuts, classifier).selectExpr("* EXCEPT (pred_label)", label_expr)


def _score_turns(
    turns: DataFrame,
    recordings: DataFrame,
    classifier: Classifier,
    limits: ChunkLimits,
    threshold: float,
) -> DataFrame:
    """Return one vote per turn, scoring audio only up to the end of its recording.

    Each unreadable recording yields one row with a null turn_id.
    """
    cuts = cut_spans(valid_turns(turns).drop("speaker"), recordings)
    turn_cuts = cuts.selectExpr(
        "*", "start_ms AS turn_start_ms", "end_ms AS turn_end_ms"
    )
    turn_columns = ["turn_id", "recording_id", "turn_start_ms", "turn_end_ms"]
    chunks = chunk_cuts(turn_cuts, limits, "least(end_ms, length_ms)").select(
        *turn_columns, "chunk_no", *PCM_COLUMNS
    )
    scored = score_audio(
        rebalance_cuts(chunks, recordings, "turn_id", "chunk_no"),
        classifier,
        all_scores=True,
    )
    votes = vote_vectors(scored, turn_columns, classifier.labels, threshold)
    return votes.withColumnsRenamed(
        {"turn_start_ms": "start_ms", "turn_end_ms": "end_ms"}
    )


def _write_segments(
    segments: DataFrame, scope: DataFrame, out: Output, **reports: DataFrame
) -> DataFrame:
    table = out.table("segments")
    run_concurrently(
        out.spark,
        lambda: table.upsert(segments, ["recording_id"], scope),
        lambda: out.replace_all(**reports),
    )
    return table.read()
