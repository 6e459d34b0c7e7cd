"""Build live speaker diarization segments from window predictions that may arrive late or be revised."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from turnwise.operators.frames import summarize
from turnwise.operators.segments import merge_adjacent_spans
from turnwise.operators.voting import label_if_confident
from turnwise.settings import CHUNK_LIMITS, CONFIDENCE_THRESHOLD
from turnwise.storage.folders import Location
from turnwise.storage.tables import Output
from turnwise.streaming.runner import start_upsert_query

# State and stored segments are grouped into blocks of this many windows, so a new window in an unbounded
# stream rewrites one block instead of the recording's entire history.
WINDOWS_PER_BLOCK = 512

_BLOCK_KEY = ["recording_id", "block"]


def follow_window_scores(
    scores: DataFrame,
    output: Location,
    window_ms: int = CHUNK_LIMITS.max_ms,
    threshold: float = CONFIDENCE_THRESHOLD,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain the ``segments`` table: runs of confident windows with the same label, per recording and block."""
    prediction = f"struct(window_no, scored_at, {label_if_confident('label', 'score', threshold)} AS label)"
    block_predictions = summarize(
        scores,
        ["recording_id", f"window_no DIV {WINDOWS_PER_BLOCK} AS block"],
        f"collect_set({prediction}) AS seen",
    )
    is_latest_and_confident = (
        "w.label IS NOT NULL AND NOT get(ordered, i + 1).window_no <=> w.window_no"
    )
    windows_expr = f"transform(array(sort_array(seen)), ordered -> filter(ordered, (w, i) -> {is_latest_and_confident}))"
    segment = f"""struct(a.label AS label, a.window_no * {window_ms} AS start_ms,
        (b.window_no + 1) * {window_ms} AS end_ms, b.window_no - a.window_no + 1 AS n_windows)"""
    runs = f"zip_with({_build_run_boundaries_expr('- 1')}, {_build_run_boundaries_expr('+ 1')}, (a, b) -> {segment})"
    blocks = block_predictions.selectExpr(
        *_BLOCK_KEY, f"transform({windows_expr}, kept -> {runs})[0] AS segments"
    )
    return start_upsert_query(blocks, "segments", _BLOCK_KEY, output, every)


def read_current_segments(spark: SparkSession, output: Location) -> DataFrame:
    """Return the segments written by ``follow_window_scores``, merged across block boundaries."""
    blocks = Output.at(spark, output).table("segments").read()
    return merge_adjacent_spans(
        blocks.selectExpr("recording_id", "inline(segments)"),
        "start_ms",
        weight="n_windows",
    )


def _build_run_boundaries_expr(offset: str) -> str:
    """Build a SQL expression for the ``kept`` windows that start (offset ``- 1``) or end (``+ 1``) a run."""
    neighbour = f"get(kept, i {offset})"
    is_same_run = (
        f"{neighbour}.window_no = w.window_no {offset} AND {neighbour}.label = w.label"
    )
    return f"filter(kept, (w, i) -> ({is_same_run}) IS NOT TRUE)"
