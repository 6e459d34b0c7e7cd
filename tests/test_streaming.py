"""Streaming tests that ingest the edge-case tables in batches, with a restart and a micro-batch replay in between."""

import re
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.helpers import (
    assert_same_rows,
    at,
    connect,
    make_speech_wav,
    to_sorted_tuples,
    write_table,
)
from tests.odd_tables import LABELS
from turnwise.operators import skew
from turnwise.plans import annotations, labeling, runs, turns
from turnwise.sources.tables import read_table, stream_as
from turnwise.storage.tables import StoredTable
from turnwise.streaming.annotations import (
    malformed_documents,
    current_monologues,
    follow_saves,
)
from turnwise.streaming.clips import folder_totals, follow_clips, follow_turns
from turnwise.streaming.monitoring import (
    current_metrics,
    follow_confidence,
    follow_logits,
)
from turnwise.streaming.votes import read_current_votes, follow_turn_scores
from turnwise.streaming.windows import read_current_segments, follow_window_scores


@pytest.fixture
def out(tmp_path):
    return tmp_path / "out"


@pytest.fixture
def deliver(spark, odd_dir, tmp_path, out):
    def ingest_in_batches(table_name, start_query):
        table = pq.read_table(f"{odd_dir}/{table_name}.parquet")
        input_dir = tmp_path / "inbox"
        input_dir.mkdir()
        for batch_id in range(2):
            pq.write_table(
                table.take(list(range(batch_id, table.num_rows, 2))),
                input_dir / f"{batch_id}.parquet",
            )
            start_query(stream_as(spark, str(input_dir), table_name)).awaitTermination()
            # Simulate a crash between writing a batch and committing it to the checkpoint.
            for commit_file in (out / "progress/commits").glob(f"*{batch_id}*"):
                commit_file.unlink()

    return ingest_in_batches


@pytest.fixture
def assert_matches(odd_dir):
    def compare(actual, reference_sql):
        expected = connect(odd_dir).sql(reference_sql).to_arrow_table()
        assert_same_rows(
            to_sorted_tuples(actual, *expected.column_names), to_sorted_tuples(expected)
        )

    return compare


def list_checkpoint_entries(spark):
    return {
        path.name for path in Path(spark.conf.get("spark.checkpoint.dir")).iterdir()
    }


def test_annotation_upserts(spark, out, deliver, assert_matches):
    deliver("annotation_files", lambda stream: follow_saves(stream, out))
    assert_matches(current_monologues(spark, out), annotations.CURRENT_MONOLOGUES_SQL)
    status_sql = (
        f"SELECT annotation_file, status FROM ({annotations.DOCUMENT_STATUS_SQL})"
    )
    assert_matches(
        malformed_documents(spark, out),
        f"{status_sql} WHERE status IN ('bad_json', 'no_list')",
    )


def test_turn_votes(spark, odd_dir, out, deliver, assert_matches):
    read_turns = partial(read_table, spark, odd_dir, "diarized_turns")
    deliver("turn_scores", lambda stream: follow_turn_scores(stream, read_turns, out))
    assert_matches(read_current_votes(spark, out), turns.SCORED_TURN_VOTES_SQL)


def test_running_stream_picks_up_turns_written_after_start(spark, tmp_path, out):
    def write_scored_turn(n):
        turn = (n, 1, 2 * n, 2 * n + 2, "A", "S", at(0))
        score = (1, n, 0, "ada", 0.9, at(0))
        write_table(
            tmp_path / f"diarized_turns.parquet/{n}.parquet", "diarized_turns", [turn]
        )
        write_table(tmp_path / "inbox/.draft", "turn_scores", [score])
        (tmp_path / "inbox/.draft").rename(tmp_path / f"inbox/{n}.parquet")

    write_scored_turn(0)
    scores_df = stream_as(spark, str(tmp_path / "inbox"), "turn_scores")
    query = follow_turn_scores(
        scores_df,
        partial(read_table, spark, tmp_path, "diarized_turns"),
        out,
        every="1 second",
    )
    try:
        query.processAllAvailable()
        write_scored_turn(1)
        query.processAllAvailable()
    finally:
        query.stop()
    assert to_sorted_tuples(read_current_votes(spark, out), "turn_id", "label") == [
        (0, "ada"),
        (1, "ada"),
    ]


def test_late_arriving_turn_is_matched_with_pending_scores(spark, tmp_path, out):
    scores = [
        (1, n, chunk, "ada", 0.9, at(0)) for n in (0, 1) for chunk in range(100 * n + 1)
    ]
    write_table(tmp_path / "inbox/0.parquet", "turn_scores", scores)
    read_turns = partial(read_table, spark, tmp_path, "diarized_turns")
    initial_entries = list_checkpoint_entries(spark)
    for n in (0, 1):
        write_table(
            tmp_path / f"diarized_turns.parquet/{n}",
            "diarized_turns",
            [(n, 1, 0, 500, "A", "S", at(0))],
        )
        follow_turn_scores(
            stream_as(spark, f"{tmp_path}/inbox", "turn_scores"), read_turns, out
        ).awaitTermination()
    assert to_sorted_tuples(
        read_current_votes(spark, out), "turn_id", "label", "n_scores"
    ) == [(0, "ada", 1), (1, "ada", 101)]
    assert (
        StoredTable(spark, out / "pending").read().isEmpty()
        and list_checkpoint_entries(spark) == initial_entries
    )


@pytest.mark.parametrize("broadcast_bytes", [skew.BROADCAST_BYTES, 0])
@pytest.mark.parametrize("unknown", [[], [9], [None]])
def test_only_unmatched_scores_remain_pending(
    spark, tmp_path, out, monkeypatch, broadcast_bytes, unknown
):
    monkeypatch.setattr(skew, "BROADCAST_BYTES", broadcast_bytes)
    # Synthetic turns: 1 is duplicated, 2 is invalid, 3 has invalid and valid rows, 4 is long with a null recording_id.
    turn_rows = [
        (1, 1, 0, 2),
        (1, 1, 0, 2),
        (2, 1, 5, 3),
        (3, 7, None, 9),
        (3, 1, 4, 6),
        (4, None, 0, 500),
        (None, 1, 0, 2),
    ]
    write_table(
        tmp_path / "diarized_turns.parquet",
        "diarized_turns",
        [(*turn, "A", "S", at(0)) for turn in turn_rows],
    )
    write_table(
        tmp_path / "inbox/0",
        "turn_scores",
        [(1, n, 0, "ada", 0.9, at(0)) for n in (1, 1, 2, 3, 4, *unknown)],
    )
    read_turns = partial(read_table, spark, tmp_path, "diarized_turns")
    follow_turn_scores(
        stream_as(spark, f"{tmp_path}/inbox", "turn_scores"), read_turns, out
    ).awaitTermination()
    votes = to_sorted_tuples(
        read_current_votes(spark, out),
        "turn_id",
        "recording_id",
        "end_ms",
        "label",
        "n_scores",
    )
    assert votes == [
        (1, 1, 2000, "ada", 1),
        (3, 1, 6000, "ada", 1),
        (4, None, 500_000, "ada", 1),
    ]
    pending_df = StoredTable(spark, out / "pending").read()
    assert pending_df.columns == ["turn_id", "block", "scores"] and to_sorted_tuples(
        pending_df, "turn_id"
    ) == [(n,) for n in unknown]


@pytest.mark.parametrize("n_scores", [0, 1])
def test_empty_turns_table_produces_no_votes(spark, tmp_path, out, n_scores):
    write_table(tmp_path / "diarized_turns.parquet", "diarized_turns", [])
    write_table(
        tmp_path / "inbox/0", "turn_scores", [(1, 1, 0, "ada", 0.9, at(0))] * n_scores
    )
    read_turns = partial(read_table, spark, tmp_path, "diarized_turns")
    follow_turn_scores(
        stream_as(spark, f"{tmp_path}/inbox", "turn_scores"), read_turns, out
    ).awaitTermination()
    assert (
        read_current_votes(spark, out).isEmpty()
        and StoredTable(spark, out / "pending").read().count() == n_scores
    )


def test_clips_are_backfilled_for_late_or_repaired_recordings(spark, tmp_path, out):
    wav_bytes = make_speech_wav([("ada", 3)])
    read_recordings = partial(read_table, spark, tmp_path, "recordings")
    batches = [
        ([(0, wav_bytes, 0), (1, wav_bytes[:50], 0)], range(4)),
        ([(0, wav_bytes, 0), (1, wav_bytes, 5), (2, wav_bytes, 5)], [4]),
    ]
    for batch_id, (files, turn_ids) in enumerate(batches):
        write_table(
            tmp_path / "recordings.parquet",
            "recordings",
            [(n, "a.wav", at(t), wav) for n, wav, t in files],
        )
        write_table(
            tmp_path / f"inbox/{batch_id}",
            "diarized_turns",
            [(n, n % 4, 0, 1, "A", "S", at(0)) for n in turn_ids],
        )
        follow_turns(
            stream_as(spark, f"{tmp_path}/inbox", "diarized_turns"),
            read_recordings,
            out,
        ).awaitTermination()
    assert to_sorted_tuples(folder_totals(spark, out), "recording_id", "n_clips") == [
        (0, 2),
        (1, 1),
        (2, 1),
    ]
    for table_name in ("pending", "problems"):
        assert to_sorted_tuples(
            StoredTable(spark, out / table_name).read(), "recording_id"
        ) == [(3,)]


def test_window_segments_plan_has_no_python_udfs(spark, odd_dir, out, capsys):
    query = follow_window_scores(
        stream_as(spark, f"{odd_dir}/window_scores.parquet", "window_scores"), out
    )
    query.awaitTermination()
    query.explain()
    plan = capsys.readouterr().out
    assert "StateStoreSave" in plan and not re.search("Python|Pandas|Arrow", plan)


def test_window_segments(spark, out, deliver, assert_matches):
    deliver("window_scores", lambda stream: follow_window_scores(stream, out))
    assert_matches(
        read_current_segments(spark, out).withColumnRenamed("n_parts", "n_windows"),
        labeling.LIVE_SEGMENTS_SQL,
    )


def test_epoch_metrics(spark, out, deliver, assert_matches):
    deliver("eval_logits", lambda stream: follow_logits(stream, LABELS, out))
    assert_matches(current_metrics(spark, out), runs.RUNNING_METRICS_SQL)


def test_daily_confidence_uses_utc_and_preserves_session_config(
    spark, out, deliver, assert_matches, settings
):
    settings({"spark.sql.session.timeZone": "Pacific/Auckland"})
    deliver("window_scores", lambda stream: follow_confidence(stream, out))
    assert_matches(current_metrics(spark, out), labeling.DAILY_CONFIDENCE_SQL)
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None
