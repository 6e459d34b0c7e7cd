"""Operations on time spans of a recording: validating turns, chunking them, and merging adjacent spans.

A live feed can account for a large share of all rows, so a whole recording is never sorted in one task.
Rows are first sorted within one-hour blocks. A second pass handles block boundaries by moving only the
first and last row of each block into a shared window partition per recording.
"""

from pyspark.sql import DataFrame

from turnwise.functions.times import chunk_count, rounded_ms, is_valid_span
from turnwise.operators.frames import explode_range, over, summarize
from turnwise.settings import CHUNK_LIMITS, ChunkLimits

BLOCK_MS = 3_600_000

_ORDER = "start_ms, end_ms, first_id"
_BLOCK_WINDOW = over(["recording_id", "block"], _ORDER)
_SHARD_WINDOW = over(["recording_id", "lane"], _ORDER)
_AT_BLOCK_BOUNDARY = (
    f"(lag(block) {_BLOCK_WINDOW} IS NULL OR lead(block) {_BLOCK_WINDOW} IS NULL)"
)

# Shard key for the second pass: a recording's boundary rows share the null shard, and the rest are sharded by block.
_SHARD_EXPR = "IF(at_border, NULL, block) AS lane"


def valid_turns(turns: DataFrame, keep_ids: bool = False) -> DataFrame:
    """Return deduplicated turns with valid time spans: turn_id, recording_id, speaker, start_ms, end_ms.

    With ``keep_ids``, invalid turns are also returned, with every column except turn_id set to null.
    """
    flagged = turns.selectExpr(
        "turn_id",
        "recording_id",
        "speaker",
        f"{rounded_ms('start_s')} AS start_ms",
        f"{rounded_ms('end_s')} AS end_ms",
        f"{is_valid_span('start_s', 'end_s')} AS usable",
    )
    if keep_ids:
        columns = ("recording_id", "speaker", "start_ms", "end_ms")
        return summarize(
            flagged,
            ["turn_id"],
            *(f"first({name}) FILTER (WHERE usable) AS {name}" for name in columns),
        )
    return flagged.filter("usable").drop("usable").dropDuplicates(["turn_id"])


def invalid_turns(turns: DataFrame) -> DataFrame:
    """Return the turns rejected by ``valid_turns``, deduplicated by turn_id."""
    invalid = turns.filter(f"NOT {is_valid_span('start_s', 'end_s')}")
    return invalid.selectExpr(
        "turn_id", "recording_id", "start_s", "end_s"
    ).dropDuplicates(["turn_id"])


def chunk_spans(spans: DataFrame, limits: ChunkLimits = CHUNK_LIMITS) -> DataFrame:
    """Split each span into chunks aligned to its start, each with ``chunk_no`` and its own start_ms and end_ms."""
    exploded = explode_range(
        spans, "0", f"{chunk_count('end_ms - start_ms', limits)} - 1", "piece"
    )
    return exploded.selectExpr(
        "* EXCEPT (piece, start_ms, end_ms)",
        "CAST(piece AS INT) AS chunk_no",
        f"start_ms + piece * {limits.max_ms} AS start_ms",
        f"least(start_ms + (piece + 1) * {limits.max_ms}, end_ms) AS end_ms",
    )


def merge_adjacent_spans(
    spans: DataFrame, row_id: str, label: str = "label", weight: str = "1L"
) -> DataFrame:
    """Merge consecutive spans with equal labels (null-safe) when one starts exactly where the previous ends.

    Spans are ordered by start, end and ``row_id``. Returns recording_id, label,
    start_ms, end_ms, first_id and n_parts, the summed ``weight`` of the merged rows.
    """
    with_blocks = spans.selectExpr(
        "recording_id",
        f"{label} AS label",
        "start_ms",
        "end_ms",
        f"{row_id} AS first_id",
        f"{weight} AS n_parts",
        f"start_ms DIV {BLOCK_MS} AS block",
    ).selectExpr("*", f"{_AT_BLOCK_BOUNDARY} AS at_border")
    within_blocks = _merge_runs(
        with_blocks, "block", "true", "bool_or(at_border) AS at_border"
    )
    # Only merge across blocks: if a block's first and last runs still look adjacent, another run lies between them.
    across_blocks = _merge_runs(
        within_blocks.selectExpr("*", _SHARD_EXPR),
        "lane",
        f"lag(block) {_SHARD_WINDOW} < block",
    )
    return across_blocks.drop("lane")


def with_previous_segment(segments: DataFrame) -> DataFrame:
    """Add ``previous``, the label and end_ms of the preceding segment, or null for a recording's first segment."""
    lag_expr = "lag(struct(label, end_ms))"
    within_blocks = segments.selectExpr(
        "*", f"start_ms DIV {BLOCK_MS} AS block"
    ).selectExpr(
        "*",
        f"{lag_expr} {_BLOCK_WINDOW} AS in_block",
        f"{_AT_BLOCK_BOUNDARY} AS at_border",
    )
    return within_blocks.selectExpr("*", _SHARD_EXPR).selectExpr(
        *segments.columns, f"coalesce(in_block, {lag_expr} {_SHARD_WINDOW}) AS previous"
    )


def _merge_runs(
    spans: DataFrame, partition_col: str, merge_condition: str, *extra_aggs: str
) -> DataFrame:
    window = over(["recording_id", partition_col], _ORDER)
    continues_run = f"lag(end_ms) {window} = start_ms AND lag(label) {window} <=> label AND {merge_condition}"
    with_run_starts = spans.selectExpr("*", f"({continues_run}) IS NOT TRUE AS opens")
    runs = summarize(
        with_run_starts.selectExpr("*", f"sum(int(opens)) {window} AS run"),
        ["recording_id", partition_col, "run", "label"],
        "min(start_ms) AS start_ms",
        "max(end_ms) AS end_ms",
        "max(IF(opens, first_id, NULL)) AS first_id",
        "sum(n_parts) AS n_parts",
        *extra_aggs,
    )
    return runs.drop("run")
