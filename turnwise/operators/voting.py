"""Assign speaker labels from chunk and window scores.

The score log has one row per chunk and speaker, plus duplicates. Voting partitions it by turn and shard (``lane``)
to spread very long turns across tasks. A single sort is then reused to deduplicate, sum scores and join the turns.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from turnwise.functions.literals import double_literal, text, string_array_literal
from turnwise.functions.numbers import round_for_comparison, finite
from turnwise.functions.times import chunk_count
from turnwise.operators.frames import over, summarize
from turnwise.operators.segments import merge_adjacent_spans, valid_turns
from turnwise.operators.skew import Lookup
from turnwise.settings import CHUNK_LIMITS, CONFIDENCE_THRESHOLD, ChunkLimits

# Maximum number of speakers to pivot into columns, which is about three times as fast as collecting sets of scores.
PIVOTED_CLASSES = 48

_CHUNK_KEY = ["turn_id", "chunk_no"]

# Turns are joined to their chunks by shard, with chunks assigned round-robin in batches of _LANE_CHUNKS. Most turns
# need one shard, and _LANES caps the shard count even if a turn's end time is implausibly large.
_LANE_CHUNKS, _LANES = 256, 4096


def vote_turns(
    turns: DataFrame,
    scores: DataFrame,
    limits: ChunkLimits = CHUNK_LIMITS,
    threshold: float = CONFIDENCE_THRESHOLD,
    labels: Sequence[str] | None = None,
) -> DataFrame:
    """Assign each turn from ``valid_turns`` the speaker with the highest mean score across its chunks.

    Adds best_label (ties go to the first in code-point order), score, n_chunks, n_scores and ``label``,
    which is null below the threshold. Chunks that are too short are ignored, and missing scores are
    excluded from the mean. ``scores`` is scanned once. Passing ``labels`` speeds up the vote, but it must
    include every label that occurs in ``scores``.
    """
    n_eligible = chunk_count("end_ms - start_ms", limits)
    last_shard = (
        f"least(greatest({n_eligible} - 1, 0) DIV {_LANE_CHUNKS}, {_LANES - 1})"
    )
    turn_shards = turns.selectExpr(
        "*",
        f"{n_eligible} AS n_counting",
        f"explode(sequence(0L, {last_shard})) AS lane",
    )
    if labels and len(labels) <= PIVOTED_CLASSES:
        votes = _vote_by_pivot(turn_shards, scores, turns.columns, sorted(labels))
    else:
        votes = _vote_by_ranking(turn_shards, scores, turns.columns)
    return votes.selectExpr(
        "*", f"{label_if_confident('best_label', 'score', threshold)} AS label"
    )


def vote_vectors(
    chunks: DataFrame, turn_cols: Sequence[str], labels: Sequence[str], threshold: float
) -> DataFrame:
    """Return ``turn_cols``, score and label by voting on chunk ``pred_scores`` (in ``labels`` order, or null)."""
    if len(labels) <= PIVOTED_CLASSES:
        means = (
            round_for_comparison(f"avg(pred_scores[{index}])")
            for index in range(len(labels))
        )
        candidates = ", ".join(
            f"struct(-{mean} AS cost, {text(label)} AS name)"
            for mean, label in zip(means, labels)
        )
        votes = summarize(chunks, turn_cols, f"array_min(array({candidates})) AS best")
    else:
        scores = chunks.selectExpr(*turn_cols, "posexplode_outer(pred_scores)")
        means = summarize(
            scores, [*turn_cols, "pos"], f"-{round_for_comparison('avg(col)')} AS cost"
        )
        votes = summarize(
            means,
            turn_cols,
            f"min(struct(cost, get({string_array_literal(labels)}, pos) AS name)) AS best",
        )
    return votes.selectExpr(
        *turn_cols,
        "-best.cost AS score",
        f"{label_if_confident('best.name', '-best.cost', threshold)} AS label",
    )


def turn_segments(
    turns: DataFrame,
    scores: DataFrame,
    limits: ChunkLimits = CHUNK_LIMITS,
    threshold: float = CONFIDENCE_THRESHOLD,
) -> DataFrame:
    """Build speaker segments by labeling turns and merging adjacent ones. Low-confidence segments have a null label."""
    return merge_adjacent_spans(
        vote_turns(valid_turns(turns).drop("speaker"), scores, limits, threshold),
        "turn_id",
    )


def label_if_confident(label: str, score: str, threshold: float) -> str:
    """Build a SQL expression that returns the label if its score is finite and meets the threshold, else null."""
    return (
        f"IF({finite(score)} AND {score} >= {double_literal(threshold)}, {label}, NULL)"
    )


def window_segments(
    scores: DataFrame,
    formats: Lookup,
    limits: ChunkLimits = CHUNK_LIMITS,
    threshold: float = CONFIDENCE_THRESHOLD,
) -> DataFrame:
    """Build merged speaker segments from each window's latest prediction. Low-confidence windows leave gaps.

    Windows are clipped to the recording length when it is available in ``formats``.
    """
    latest = summarize(
        scores.filter("window_no >= 0"),
        ["recording_id", "window_no"],
        f"max_by({label_if_confident('label', 'score', threshold)}, scored_at) AS label",
    )
    windows = formats.attach(
        latest.filter("label IS NOT NULL"), "window_no", "left", log=scores
    ).selectExpr(
        "recording_id",
        "window_no",
        "label",
        f"window_no * {limits.max_ms} AS start_ms",
        f"least((window_no + 1) * {limits.max_ms}, length_ms) AS end_ms",
    )
    return merge_adjacent_spans(
        windows.filter(f"end_ms - start_ms >= {max(limits.min_ms, 1)}"), "window_no"
    )


def top_speakers(scores: DataFrame, k: int | None = 1) -> DataFrame:
    """Return the top ``k`` speakers per chunk (all if None) with one-based rank, label, score and n_labels."""
    if k is not None and k < 1:
        raise ValueError(f"At least one speaker per chunk must be kept, got {k}")
    top_k_expr = "ranked" if k is None else f"slice(ranked, 1, {k})"
    chunks = _collect_ranked_scores(scores.filter(finite("score")), _CHUNK_KEY)
    top_k = chunks.selectExpr(
        *_CHUNK_KEY, "bigint(size(ranked)) AS n_labels", f"{top_k_expr} AS best"
    )
    return top_k.selectExpr("* EXCEPT (best)", "posexplode(best)").selectExpr(
        *_CHUNK_KEY, "pos + 1 AS rank", "col.label", "-col.cost AS score", "n_labels"
    )


def score_vectors(scores: DataFrame, labels: Sequence[str]) -> DataFrame:
    """Build each chunk's ``pred_scores`` in ``labels`` order. Missing scores become 0, counted in ``n_filled``."""
    cleaned = scores.selectExpr(
        *_CHUNK_KEY, "label", f"IF({finite('score')}, score, NULL) AS score"
    )
    if len(labels) <= PIVOTED_CLASSES:
        vector = f"array({', '.join(map(_label_score_expr, labels))})"
    else:
        score_map = "map_from_entries(collect_set(struct(label, score)))"
        vector = f"transform(array({score_map}), found -> transform({string_array_literal(labels)}, name -> found[name]))[0]"
    return summarize(cleaned, _CHUNK_KEY, f"{vector} AS found").selectExpr(
        *_CHUNK_KEY,
        "transform(found, score -> coalesce(score, 0D)) AS pred_scores",
        "size(filter(found, score -> score IS NULL)) AS n_filled",
    )


def _with_shard_key(chunks: DataFrame) -> DataFrame:
    return chunks.selectExpr(
        "turn_id AS of_turn",
        f"chunk_no DIV {_LANE_CHUNKS} % {_LANES} AS of_lane",
        "* EXCEPT (turn_id)",
    )


def _join_chunks(turn_shards: DataFrame, sharded_chunks: DataFrame) -> DataFrame:
    """Left join each turn shard to its eligible chunk rows from ``_with_shard_key``."""
    join_condition = "turn_id = of_turn AND lane = of_lane AND chunk_no >= 0 AND chunk_no < n_counting"
    return turn_shards.join(sharded_chunks, expr(join_condition), "left")


def _label_score_expr(label: str) -> str:
    return f"max(IF(label = {text(label)}, score, NULL))"


def _collect_ranked_scores(
    scores: DataFrame, group_cols: Sequence[str], *extra: str
) -> DataFrame:
    """Collect each group's distinct speaker scores into ``ranked``, highest score first."""
    ranked = "sort_array(collect_set(struct(-score AS cost, label)) FILTER (WHERE score IS NOT NULL)) AS ranked"
    return summarize(scores, group_cols, ranked, *extra)


def _running_totals(scores: DataFrame) -> DataFrame:
    """Deduplicate scores and compute their running sum, running count and ``next_chunk_no`` per shard and speaker."""
    sharded = _with_shard_key(
        scores.filter(f"chunk_no >= 0 AND {finite('score')}").select(
            *_CHUNK_KEY, "label", "score"
        )
    )
    window = over(["of_turn", "of_lane", "label"], "chunk_no, score")
    is_duplicate = f"lag(chunk_no) {window} <=> chunk_no AND lag(score) {window} <=> score AS repeated"
    deduplicated = (
        sharded.repartition("of_turn", "of_lane")
        .selectExpr("*", is_duplicate)
        .filter("NOT repeated")
    )
    return deduplicated.selectExpr(
        "* EXCEPT (score, repeated)",
        f"sum(score) {window} AS total",
        f"row_number() {window} AS n_added",
        f"lead(chunk_no) {window} AS next_chunk_no",
    )


def _vote_by_pivot(
    turn_shards: DataFrame,
    scores: DataFrame,
    turn_cols: Sequence[str],
    labels: Sequence[str],
) -> DataFrame:
    score_cols = [f"score_{index}" for index in range(len(labels))]
    pivot_exprs = (
        f"{_label_score_expr(label)} AS {column}"
        for label, column in zip(labels, score_cols)
    )
    pivoted = summarize(
        scores.filter(finite("score")), _CHUNK_KEY, "count(*) AS n_rows", *pivot_exprs
    )
    turn_scores = summarize(
        _join_chunks(turn_shards, _with_shard_key(pivoted)),
        turn_cols,
        f"array({', '.join(round_for_comparison(f'avg({column})') for column in score_cols)}) AS means",
        "count(n_rows) AS n_chunks",
        f"{' + '.join(f'count({column})' for column in score_cols)} AS n_scores",
    )
    return turn_scores.selectExpr(
        "* EXCEPT (means)",
        f"get({string_array_literal(labels)}, int(array_position(means, array_max(means))) - 1) AS best_label",
        "array_max(means) AS score",
    )


def _vote_by_ranking(
    turn_shards: DataFrame, scores: DataFrame, turn_cols: Sequence[str]
) -> DataFrame:
    # Single-shard turns only need their top speaker. Longer turns keep all, as the winner may not lead in any shard.
    candidates = _aggregate_shard_scores(turn_shards, scores).filter(
        f"leads OR n_counting > {_LANE_CHUNKS}"
    )
    speaker_window = over([*turn_cols, "label"])
    mean = round_for_comparison(
        f"sum(total) {speaker_window} / sum(n_added) {speaker_window}"
    )
    votes = _collect_ranked_scores(
        candidates.repartition("turn_id").selectExpr("*", f"{mean} AS score"),
        turn_cols,
        "sum(lane_chunks) FILTER (WHERE leads) AS n_chunks",
        "sum(lane_scores) FILTER (WHERE leads) AS n_scores",
        "max(score) AS score",
    )
    return votes.selectExpr(
        *turn_cols,
        "n_chunks",
        "n_scores",
        "get(ranked, 0).label AS best_label",
        "score",
    )


def _aggregate_shard_scores(turn_shards: DataFrame, scores: DataFrame) -> DataFrame:
    """Sum scores per shard and speaker, adding the shard's chunk and score counts. ``leads`` flags its top speaker.

    Each sum is the running total at the speaker's last eligible chunk. A groupBy after the join would give the
    same result, but would hold hash tables in memory alongside the sorted scores.
    """
    window = over(["turn_id", "lane"])
    joined = _join_chunks(turn_shards, _running_totals(scores)).selectExpr(
        "*",
        f"size(collect_set(chunk_no) {window}) AS lane_chunks",
        f"count(chunk_no) {window} AS lane_scores",
    )
    totals = joined.filter("next_chunk_no IS NULL OR next_chunk_no >= n_counting")
    best_label = f"min_by(label, struct(-{round_for_comparison('total / n_added')}, label)) {window}"
    return totals.selectExpr("*", f"label <=> {best_label} AS leads")
