"""Tests for the input scan counts and shuffle volume of end-to-end jobs, measured from the Spark event log."""

import json
from contextlib import contextmanager
from functools import partial

import numpy as np
import pytest

from tests.helpers import (
    at,
    make_annotation_body,
    make_dataframe,
    make_wav,
    to_sorted_tuples,
    write_table,
)
from turnwise.jobs.expansion import expand_documents
from turnwise.jobs.experiments import Grid, run_experiment
from turnwise.jobs.labeling import label_from_audio
from turnwise.models.scoring import CustomClassifier
from turnwise.operators import audio
from turnwise.plans import labeling
from turnwise.sources.tables import read_table, stream_table
from turnwise.streaming.votes import follow_turn_scores

N_RECORDINGS, AUDIO_BYTES = 6, 1_920_000
N_TURNS, N_CHUNKS, N_SPEAKERS = 1000, 3, 20
N_SCORES = N_TURNS * N_CHUNKS * N_SPEAKERS
STUB_CLASSIFIER = CustomClassifier(
    ["ada"], lambda: lambda waveforms: np.ones((len(waveforms), 1))
)


class SparkJobEvents(list):
    """Spark event log entries, with helpers for aggregating task metrics."""

    def rows_scanned(self, table, column):
        def find_accumulator_ids(node):
            metadata = node["metadata"]
            if (
                f"/{table}.parquet" in metadata.get("Location", "")
                and f"{column}:" in metadata["ReadSchema"]
            ):
                yield from (
                    m["accumulatorId"]
                    for m in node["metrics"]
                    if m["name"] == "number of output rows"
                )
            for child in node["children"]:
                yield from find_accumulator_ids(child)

        acc_ids = {
            acc_id
            for event in self
            if "sparkPlanInfo" in event
            for acc_id in find_accumulator_ids(event["sparkPlanInfo"])
        }
        updates = (
            update
            for task in self.tasks()
            for update in task["Task Info"]["Accumulables"]
        )
        return sum(
            int(update["Update"]) for update in updates if update["ID"] in acc_ids
        )

    def rows_read(self):
        return sum(
            task["Task Metrics"]["Input Metrics"]["Records Read"]
            for task in self.tasks()
        )

    def bytes_shuffled(self):
        return sum(
            task["Task Metrics"]["Shuffle Write Metrics"]["Shuffle Bytes Written"]
            for task in self.tasks()
        )

    def tasks(self):
        return [event for event in self if "Task Metrics" in event]


@pytest.fixture
def logged(spark, tmp_path_factory, settings):
    @contextmanager
    def capture_events():
        settings({"spark.sql.maxMetadataStringLength": "1000"})
        folder = tmp_path_factory.mktemp("events")
        context = spark._jsc.sc()
        jvm = spark._jvm
        events = SparkJobEvents()
        conf = (
            context.getConf()
            .set("spark.eventLog.compress", "false")
            .set("spark.eventLog.rolling.enabled", "false")
        )
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "log",
            jvm.scala.Option.empty(),
            jvm.java.net.URI(folder.as_uri()),
            conf,
            context.hadoopConfiguration(),
        )
        listener.start()
        context.listenerBus().waitUntilEmpty()
        context.addSparkListener(listener)
        try:
            yield events
        finally:
            context.listenerBus().waitUntilEmpty()
            context.removeSparkListener(listener)
            listener.stop()
        events.extend(map(json.loads, (folder / "log").read_text().splitlines()))

    return capture_events


@pytest.fixture
def recordings(spark, tmp_path, monkeypatch):
    """Return minutes of incompressible random audio, treated as if it came from a scan with many tasks."""
    monkeypatch.setattr(audio, "TASKS_PER_CORE", 0)
    for n in range(N_RECORDINGS):
        row = (
            n,
            f"{n}.wav",
            at(0),
            make_wav(np.random.default_rng(n).bytes(AUDIO_BYTES), 16_000, bits=16),
        )
        write_table(tmp_path / f"recordings.parquet/{n}.parquet", "recordings", [row])
    return read_table(spark, tmp_path, "recordings")


@pytest.fixture
def scored_dir(tmp_path):
    """Write synthetic turns with incompressible random scores and return the data directory."""
    turns = [(n, n % 10, n, n + 2 * N_CHUNKS, "A", "S", at(0)) for n in range(N_TURNS)]
    score_values = np.random.default_rng(0).random((N_TURNS, N_CHUNKS, N_SPEAKERS))
    scores = [
        (n % 10, n, chunk, f"s{speaker}", p, at(0))
        for (n, chunk, speaker), p in np.ndenumerate(score_values)
    ]
    write_table(tmp_path / "diarized_turns.parquet/0", "diarized_turns", turns)
    write_table(tmp_path / "turn_scores.parquet/0", "turn_scores", scores)
    return tmp_path


def stream_votes(spark, folder, output_name):
    read_turns = partial(read_table, spark, folder, "diarized_turns")
    follow_turn_scores(
        stream_table(spark, folder, "turn_scores"), read_turns, folder / output_name
    ).awaitTermination()


def make_turns_df(recordings):
    rows = [
        (n, n % N_RECORDINGS, n // 2, n // 2 + 9.5, "A", "S", at(0)) for n in range(100)
    ]
    return make_dataframe(recordings.sparkSession, "diarized_turns", rows)


def make_annotation_files_df(recordings):
    rows = [
        (f"{n}.json", f"{n}.wav", at(0), make_annotation_body(("ada", 1, 59)))
        for n in range(N_RECORDINGS)
    ]
    return make_dataframe(recordings.sparkSession, "annotation_files", rows)


@pytest.mark.parametrize(
    "query", [labeling.label_recordings_by_turns, labeling.attribute_transcript_words]
)
def test_turn_scores_are_scanned_once(spark, data_dir, logged, query):
    with logged() as events:
        query(spark, data_dir).collect()
    assert (
        events.rows_scanned("turn_scores", "label")
        == read_table(spark, data_dir, "turn_scores").count()
    )


@pytest.mark.parametrize(
    "query", [labeling.speaker_transitions, labeling.score_labels_against_annotations]
)
def test_shuffle_bytes_per_score_are_bounded(
    spark, scored_dir, logged, settings, query
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    write_table(
        scored_dir / "recordings.parquet", "recordings", [(0, "0.wav", at(0), None)]
    )
    annotation_row = ("0.json", "0.wav", at(0), make_annotation_body(("s0", 1, 59)))
    write_table(
        scored_dir / "annotation_files.parquet", "annotation_files", [annotation_row]
    )
    with logged() as events:
        assert query(spark, scored_dir).collect()
    # A random score takes 8 bytes, and its keys almost as many.
    assert events.bytes_shuffled() < 24 * N_SCORES


def test_streaming_votes_reread_turns_only_once(spark, scored_dir, logged):
    with logged() as events:
        stream_votes(spark, scored_dir, "votes")
    # One read each of the turns table, scored IDs and validated turns; a cached batch also counts as one record.
    assert (events.rows_read() - N_SCORES) // N_TURNS == 3


def test_long_and_missing_turns_do_not_reshuffle_all_streamed_scores(
    spark, scored_dir, logged, settings
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    with logged() as baseline_events:
        stream_votes(spark, scored_dir, "usual")
    write_table(
        scored_dir / "diarized_turns.parquet/1",
        "diarized_turns",
        [(-1, 0, 0, 500, "A", "S", at(0))],
    )
    write_table(
        scored_dir / "turn_scores.parquet/1",
        "turn_scores",
        [(0, n, 0, "s0", 0.9, at(0)) for n in (-1, -2)],
    )
    with logged() as edge_case_events:
        stream_votes(spark, scored_dir, "odd")
    assert (
        edge_case_events.bytes_shuffled() - baseline_events.bytes_shuffled() < N_SCORES
    )
