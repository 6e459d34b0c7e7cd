"""Tests for chunking, voting and merging, using hand-written rows and pure-Python reference implementations."""

from statistics import fmean

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.helpers import assert_same_rows, at, make_dataframe, to_sorted_tuples
from turnwise.jobs.labeling import label_from_scores
from turnwise.operators import voting
from turnwise.operators.frames import explode_range, create_local_dataframe
from turnwise.operators.intervals import BIN_MS, join_overlapping
from turnwise.operators.segments import (
    BLOCK_MS,
    chunk_spans,
    merge_adjacent_spans,
    valid_turns,
    with_previous_segment,
)
from turnwise.operators.voting import top_speakers, vote_turns
from turnwise.settings import ChunkLimits
from turnwise.storage.tables import Output

random_spans = st.lists(
    st.tuples(
        st.integers(1, 2),
        st.integers(0, 24),
        st.integers(0, 7),
        st.sampled_from(["a", "a", "b", None]),
    ),
    min_size=25,
    max_size=40,
)
TURN_CHUNKS = (1, 256, 257, 600, 2**20 + 1)
random_scores = st.lists(
    st.tuples(
        st.integers(0, len(TURN_CHUNKS) - 1),
        st.sampled_from([0, 1, 255, 256, 257, 599, 2**20, 2**20 + 1]),
        st.sampled_from("abc"),
        st.sampled_from([0.0, 0.25, 1.0]),
    ),
    min_size=60,
    max_size=90,
)
few_examples = settings(max_examples=6, deadline=None, derandomize=True, database=None)


def spans(spark, rows):
    columns = ("recording_id", "start_ms", "end_ms", "first_id", "label")
    schema = "recording_id BIGINT, start_ms BIGINT, end_ms BIGINT, first_id BIGINT, label STRING"
    return create_local_dataframe(
        spark, [dict(zip(columns, row)) for row in rows], schema
    )


def scale_spans(drawn, unit):
    return sorted(
        (rec, start * unit, (start + n) * unit, i, label)
        for i, (rec, start, n, label) in enumerate(drawn)
    )


def make_turns_df(spark, *turns):
    return make_dataframe(
        spark,
        "diarized_turns",
        [(n, rec, start, end, "A", "S", at(0)) for n, rec, start, end in turns],
    )


def make_scores_df(spark, *scores):
    return make_dataframe(
        spark,
        "turn_scores",
        [(0, turn, chunk, label, p, at(0)) for turn, chunk, label, p in scores],
    )


def test_chunk_spans_drops_chunks_below_min_length(spark):
    spans_df = spans(
        spark, [(1, 10, 10 + length, length, None) for length in (0, 499, 2499, 2500)]
    )
    columns = ("first_id", "chunk_no", "start_ms", "end_ms")
    assert to_sorted_tuples(chunk_spans(spans_df), *columns) == [
        (2499, 0, 10, 2010),
        (2500, 0, 10, 2010),
        (2500, 1, 2010, 2510),
    ]
    chunks = to_sorted_tuples(chunk_spans(spans_df, ChunkLimits(0, 700)), *columns)
    assert sum(end - start for _, _, start, end in chunks) == 499 + 2499 + 2500
    assert all(0 < end - start <= 700 for _, _, start, end in chunks)


def test_chunk_limits_rejects_min_above_max():
    with pytest.raises(ValueError):
        ChunkLimits(3000, 2000)


def test_explode_range_emits_every_value_of_large_range(spark):
    range_df = explode_range(spark.range(1), "5", "200004", "n")
    assert tuple(
        range_df.selectExpr("count(*)", "count(DISTINCT n)", "min(n)").first()
    ) == (200_000, 200_000, 5)


def test_times_are_rounded_half_to_even(spark):
    assert to_sorted_tuples(
        valid_turns(make_turns_df(spark, (1, 1, 0.0625, 0.1875))), "start_ms", "end_ms"
    ) == [(62, 188)]


@few_examples
@given(random_spans)
def test_merge_across_blocks_matches_sequential_merge(spark, drawn):
    rows = scale_spans(drawn, BLOCK_MS // 3)
    expected = []
    for recording, start, end, row_id, label in rows:
        if expected and (expected[-1][0], expected[-1][2], expected[-1][4]) == (
            recording,
            start,
            label,
        ):
            expected[-1][2] = end
            expected[-1][5] += 1
        else:
            expected.append([recording, start, end, row_id, label, 1])
    merged_df = merge_adjacent_spans(spans(spark, rows), "first_id")
    columns = ("recording_id", "start_ms", "end_ms", "first_id", "label", "n_parts")
    assert to_sorted_tuples(merged_df, *columns) == sorted(map(tuple, expected))


@few_examples
@given(random_spans)
def test_previous_segment_is_found_across_blocks(spark, drawn):
    rows = scale_spans(drawn, BLOCK_MS // 3)
    expected = [
        (b[3], a[2] if a[0] == b[0] else None) for a, b in zip([(0,) * 5, *rows], rows)
    ]
    assert to_sorted_tuples(
        with_previous_segment(spans(spark, rows)), "first_id", "previous.end_ms"
    ) == sorted(expected)


@pytest.mark.parametrize("unit", [BIN_MS // 2, 100 * BIN_MS, 10**14])
@few_examples
@given(drawn=random_spans)
def test_overlap_join_emits_each_pair_once_for_any_interval_length(spark, unit, drawn):
    rows = scale_spans(drawn, unit)
    expected = [
        (a[3], b[3])
        for a in rows
        for b in rows
        if a[0] == b[0] and max(a[1], b[1]) < min(a[2], b[2])
    ]
    pairs_df = join_overlapping(spans(spark, rows), spans(spark, rows))
    assert to_sorted_tuples(pairs_df, "first_id", "other_first_id") == sorted(expected)


@pytest.mark.parametrize("labels", [None, ["zoe", "émile", "bo", "ada"]])
def test_voting_handles_threshold_boundary_ties_and_missing_scores(spark, labels):
    turns_df = make_turns_df(
        spark, (1, 1, 0, 4), (2, 1, 4, 6), (3, 1, 6, 8.4), (4, 1, 9, 1e12)
    )
    at_threshold = [
        (1, 0, "bo", 0.8),
        (1, 0, "bo", 0.8),
        (1, 1, "bo", 0.9),
        (1, 1, "ada", None),
    ]
    tied = [(2, 0, "émile", 0.5), (2, 0, "zoe", 0.5)]
    short_last_chunk = [(3, 0, "ada", 0.9), (3, 1, "ada", 0.0), (3, 1, "bo", 1.0)]
    votes_df = vote_turns(
        valid_turns(turns_df),
        make_scores_df(spark, *at_threshold, *tied, *short_last_chunk),
        labels=labels,
    )
    assert to_sorted_tuples(
        votes_df, "turn_id", "n_chunks", "best_label", "score", "label"
    ) == [
        (1, 2, "bo", 0.85, "bo"),
        (2, 1, "zoe", 0.5, None),
        (3, 1, "ada", 0.9, "ada"),
        (4, 0, None, None, None),
    ]


def test_voting_handles_null_duplicate_and_unmatched_rows(spark):
    turns_df = make_turns_df(
        spark,
        *((n, 1, 0, 4) for n in (1, 1, 2, 3, None)),
        (4, None, 0, 2),
        (5, 1, 0, 0.4),
    )
    # Synthetic data quality issues in the score log.
    null_labels = [(1, 0, None, 0.9), (1, 0, None, 0.9), (1, 1, "ada", 0.9)]
    rescored = [
        (2, 0, "ada", 1.0),
        (2, 1, "ada", 0.5),
        (2, 1, "ada", 0.75),
        (2, 1, "ada", 0.5),
    ]
    invalid = [
        (3, None, "ada", 0.9),
        (3, -1, "ada", 0.9),
        (3, 0, "ada", float("nan")),
        (3, 1, "bo", float("inf")),
    ]
    unmatched = [
        (4, -1, "bo", 0.0),
        (4, 0, "bo", 0.9),
        (4, 1, "bo", 0.0),
        (5, 0, "bo", 0.9),
        (None, 0, "bo", 0.9),
    ]
    columns = ("turn_id", "n_chunks", "n_scores", "best_label", "score", "label")
    empty_votes = {n: (n, 0, 0, None, None, None) for n in (1, 2, 3, 4, 5, None)}
    scored_votes = {
        1: (1, 2, 2, None, 0.9, None),
        2: (2, 2, 3, "ada", 0.75, None),
        4: (4, 1, 1, "bo", 0.9, "bo"),
    }
    scores_df = make_scores_df(spark, *null_labels, *rescored, *invalid, *unmatched)
    assert to_sorted_tuples(
        vote_turns(valid_turns(turns_df), scores_df), *columns
    ) == list((empty_votes | scored_votes).values())
    assert to_sorted_tuples(
        vote_turns(valid_turns(turns_df), make_scores_df(spark)), *columns
    ) == list(empty_votes.values())
    assert vote_turns(valid_turns(make_turns_df(spark)), scores_df).isEmpty()


def test_speaker_can_win_long_turn_without_leading_any_partial_aggregate(spark):
    scores_df = make_scores_df(
        spark, (1, 0, "ada", 1.0), (1, 0, "bo", 0.9), (1, 0, "zoe", 0.0)
    )
    scores_df = scores_df.union(
        make_scores_df(
            spark, (1, 256, "ada", 0.0), (1, 256, "bo", 0.9), (1, 256, "zoe", 1.0)
        )
    )
    votes_df = vote_turns(valid_turns(make_turns_df(spark, (1, 1, 0, 514))), scores_df)
    assert to_sorted_tuples(votes_df, "label", "score", "n_chunks", "n_scores") == [
        ("bo", 0.9, 2, 6)
    ]


@few_examples
@given(random_scores)
def test_votes_from_partial_aggregates_match_reference_means(spark, drawn):
    expected = []
    for turn, length in enumerate(TURN_CHUNKS):
        valid_scores = {
            (chunk, label, p)
            for n, chunk, label, p in drawn
            if n == turn and chunk < length
        }
        means = {
            name: fmean(p for _, label, p in valid_scores if label == name)
            for _, name, _ in valid_scores
        }
        best = min(means, key=lambda name: (-means[name], name), default=None)
        expected.append(
            (
                turn,
                len({chunk for chunk, _, _ in valid_scores}),
                len(valid_scores),
                best,
                means.get(best),
            )
        )
    turns_df = make_turns_df(
        spark, *((turn, 1, 0, 2 * length) for turn, length in enumerate(TURN_CHUNKS))
    )
    votes_df = vote_turns(valid_turns(turns_df), make_scores_df(spark, *drawn))
    assert_same_rows(
        to_sorted_tuples(
            votes_df, "turn_id", "n_chunks", "n_scores", "best_label", "score"
        ),
        expected,
    )


@pytest.mark.parametrize("pivoted", [0, 48])
def test_score_vectors_are_averaged_per_turn(spark, monkeypatch, pivoted):
    monkeypatch.setattr(voting, "PIVOTED_CLASSES", pivoted)
    rows = [
        (1, [0.3, 0.7]),
        (1, [0.1, 0.9]),
        (2, [0.5, 0.5]),
        (3, None),
        (4, [0.4, 0.3]),
    ]
    chunks_df = spark.createDataFrame(rows, "turn_id LONG, pred_scores ARRAY<DOUBLE>")
    votes_df = voting.vote_vectors(chunks_df, ["turn_id"], ["zoe", "ada"], 0.5)
    assert to_sorted_tuples(votes_df) == [
        (1, 0.8, "ada"),
        (2, 0.5, "ada"),
        (3, None, None),
        (4, 0.4, None),
    ]


@pytest.mark.parametrize("k, kept", [(2, 2), (None, 3), (9, 3)])
def test_top_speakers_are_ranked_by_descending_score(spark, k, kept):
    scores_df = make_scores_df(
        spark,
        (1, 0, "zoe", 0.4),
        (1, 0, "bo", 0.2),
        (1, 0, "ada", 0.4),
        (1, 0, "ada", 0.4),
    )
    assert (
        to_sorted_tuples(top_speakers(scores_df, k), "rank", "label")
        == [(1, "ada"), (2, "zoe"), (3, "bo")][:kept]
    )


def test_rerun_replaces_segments_only_for_input_recordings(spark, tmp_path):
    scores_df = make_scores_df(spark, *((turn, 0, "ada", 0.9) for turn in (1, 2, 3, 4)))
    turns_df = make_turns_df(
        spark, (1, 1, 0, 2), (2, 1, 3, 4), (3, 2, 0, 2), (4, 3, 0, 2)
    )
    label_from_scores(scores_df, tmp_path, turns=turns_df)
    rerun_df = label_from_scores(
        scores_df,
        tmp_path,
        turns=make_turns_df(spark, (1, 1, 0, 2), (4, 3, 2, 0)),
        threshold=0.95,
    )
    assert to_sorted_tuples(rerun_df, "recording_id", "end_ms", "label") == [
        (1, 2000, None),
        (2, 2000, "ada"),
    ]
    assert to_sorted_tuples(
        Output.at(spark, tmp_path).table("invalid_turns").read()
    ) == [(4, 3, 2.0, 0.0)]


def test_naive_mode_requires_recordings(spark, tmp_path):
    with pytest.raises(ValueError, match="recordings"):
        label_from_scores(make_scores_df(spark), tmp_path, "naive")
