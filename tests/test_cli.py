"""End-to-end CLI tests, from synthetic speech files to speaker-labeled segments."""

import json
from itertools import product

import numpy as np
import pytest

from tests.helpers import (
    SPEAKER_FREQUENCIES,
    make_annotation_body,
    to_pandas,
    parse_wav,
    make_wav,
    make_speech_wav,
    to_sorted_tuples,
    write_file,
    write_table,
)
from turnwise.cli import build_parser
from turnwise.cli.commands import COMMANDS
from turnwise.storage.tables import StoredTable

MEETING = [("ada", 4), ("émile", 6), (None, 2), ("bo", 2)]


def test_every_command_has_help(capsys):
    for name in COMMANDS:
        with pytest.raises(SystemExit, match="0"):
            build_parser().parse_args([name, "--help"])
        assert "--output" in capsys.readouterr().out


def test_end_to_end_speaker_labeling_from_clips_and_annotations(
    spark, tmp_path, run, data_dir
):
    for conversation, audio_format in enumerate(
        [(250, 1, 8), (250, 2, 16), (250, 1, 16), (400, 1, 16)]
    ):
        for speaker in SPEAKER_FREQUENCIES:
            write_file(
                tmp_path / f"sorted/{conversation}/{speaker.title()}/1.wav",
                make_speech_wav([(speaker, 7)], *audio_format, conversation),
            )
    write_file(tmp_path / "audio/meeting.wav", make_speech_wav(MEETING))
    write_file(
        tmp_path / "notes/meeting.json",
        make_annotation_body(("Ada", 0, 4), ("Émile", 4, 10), ("Bo", 12, 14)).encode(),
    )
    write_file(tmp_path / "new/unheard.wav", make_speech_wav(MEETING, rate=500, seed=9))

    run("expand-clips --clips ~/sorted/* --output ~/a")
    run("expand-annotations --annotations ~/notes --recordings ~/audio --output ~/b")
    run("export-chunks --expansion ~/b --output ~/loose")
    run("prepare-holdout --chunks ~/a ~/b --output ~/splits")
    run(
        f"train --dataset ~/splits --audio ~/a ~/b --transformer {data_dir}/audio_model.parquet --output ~/base"
    )
    run("train-clips --clips ~/sorted/* --base ~/base --epochs 1 --output ~/tuned")
    run(
        "evaluate --dataset ~/splits --split test --audio ~/a ~/b --model ~/tuned/model --output ~/report"
    )
    run("label-audio --recordings ~/new --model ~/tuned/model --output ~/labels")

    assert len(list(tmp_path.glob("loose/files/*/meeting-monologue_*.wav"))) == 6
    assert json.loads((tmp_path / "tuned/model/model.json").read_text())["transformer"]
    assert "| Accuracy | 100.00 % |" in (tmp_path / "report/results.md").read_text()
    assert to_sorted_tuples(
        StoredTable(spark, tmp_path / "labels/segments").read(),
        "start_ms",
        "end_ms",
        "label",
    ) == [
        (0, 4000, "ada"),
        (4000, 10_000, "émile"),
        (12_000, 14_000, "bo"),
    ]


def test_corpus_evaluation_is_reproducible_on_same_split(tmp_path, run):
    for n in range(30):
        speaker = list(SPEAKER_FREQUENCIES)[n % 3]
        write_file(
            tmp_path / f"corpus/disc_{n % 2}/{speaker}/{speaker}_{n % 4}_{n}.wav",
            make_speech_wav([(speaker, 3)], seed=n),
        )
    write_file(tmp_path / "corpus/ada_9_9.flac", b"made up, and no real FLAC")
    run("train-evaluate-corpus --corpus ~/corpus --epochs 2 --output ~/run")
    run(
        "evaluate-corpus --corpus ~/corpus --model ~/run/model/final_epoch_2 --split test --output ~/again"
    )
    first_report, second_report = (
        (tmp_path / name / "results.md").read_text() for name in ("run/test", "again")
    )
    assert "| Accuracy | 100.00 % |" in first_report
    assert float(first_report.split()[-2]) == pytest.approx(
        float(second_report.split()[-2])
    )


def test_experiment_and_evaluation_on_chunk_table_with_external_audio(
    spark, tmp_path, run
):
    rows = [
        (
            n,
            str(n // 6),
            list(SPEAKER_FREQUENCIES)[n % 3],
            f"c/{n} x.wav",
            None,
            2.0,
            None,
        )
        for n in range(30)
    ]
    for n, _, label, audio_path, *_ in rows:
        write_file(
            tmp_path / "example" / audio_path, make_speech_wav([(label, 2)], seed=n)
        )
    write_table(tmp_path / "dataset.parquet", "chunk_dataset", rows)
    run(
        "experiment --chunks ~/dataset.parquet --audio ~/example --sizes 60-minutes --trials 2 --epochs 2 --output ~/x"
    )
    assert to_sorted_tuples(
        StoredTable(spark, tmp_path / "x/summary").read(), "n_chunks", "mean_accuracy"
    ) == [(30, 1.0)]

    model_path = "~/x/trained-example-60-minutes-equalized-false-iter-0"
    run("prepare-holdout --chunks ~/dataset.parquet --output ~/splits")
    run(
        f"evaluate --dataset ~/splits --audio ~/example --model {model_path} --output ~/report"
    )
    assert "| Accuracy | 100.00 % |" in (tmp_path / "report/results.md").read_text()


def test_csv_turns_and_options_are_passed_to_jobs(spark, tmp_path, run):
    header = "turn_id,recording_id,start_s,end_s,track,speaker,emitted_at"
    write_file(
        tmp_path / "turns.csv",
        f"{header}\n1,2,0,0.3,A,S 0,\n2,2,1,1.1,A,S 0,\n".encode(),
    )
    run(
        "split-turns --recordings @/recordings.parquet --decode --turns ~/turns.csv --min-seconds 0.25 --output ~/c"
    )
    assert [path.name for path in tmp_path.rglob("*.wav")] == ["0-300.wav"]
    run(
        "label-scores --mode naive --scores @/window_scores.parquet --recordings @/recordings.parquet"
        " --threshold 0.99 --output ~/labels"
    )
    assert to_pandas(StoredTable(spark, tmp_path / "labels/segments").read()).empty


def halves():
    """Return a stub diarizer for testing the --diarizer option."""
    return lambda waveform: [(0, 1, "first"), (1, 2, "second")]


def test_diarizer_options_and_clip_export_from_table(spark, tmp_path, run):
    write_file(tmp_path / "audio/meeting.wav", make_speech_wav(MEETING))
    run("split-turns --recordings ~/audio --similarity 0 --output ~/alike")
    assert {
        path.parent.name for path in tmp_path.glob("alike/clips/run-1/*/*/*/*.wav")
    } == {"SPEAKER_00"}
    run(
        f"split-turns --recordings ~/audio --diarizer {__name__}:halves --in-table --output ~/own"
    )
    run("export-clips --index ~/own --where start_ms>0 --output ~/desk")
    assert [path.parts[-2:] for path in tmp_path.glob("[od]*/**/*.wav")] == [
        ("second", "1000-2000.wav")
    ]


def test_decodes_32_bit_audio_and_pairs_documents_from_csv(spark, tmp_path, run):
    for conversation, speaker in product(range(5), SPEAKER_FREQUENCIES):
        samples = np.frombuffer(
            parse_wav(make_speech_wav([(speaker, 2)], seed=conversation))[3], "<i2"
        )
        write_file(
            tmp_path / f"sorted/{conversation}/{speaker}/1.wav",
            make_wav((samples.astype("<i4") << 16).tobytes(), bits=32),
        )
    run("expand-clips --clips ~/sorted/* --decode --output ~/a")
    assert StoredTable(spark, tmp_path / "a/dataset").read().count() == 15

    write_file(
        tmp_path / "notes/budget.json", make_annotation_body(("Bo", 0, 2)).encode()
    )
    write_file(
        tmp_path / "pairs.csv", b"annotation_file,audio_file\nbudget.json,3/bo/1.wav\n"
    )
    run(
        "expand-annotations --annotations ~/notes --recordings ~/sorted --pairs ~/pairs.csv --decode --output ~/b"
    )
    assert to_sorted_tuples(
        StoredTable(spark, tmp_path / "b/dataset").read(), "conversation_id", "label"
    ) == [("budget", "bo")]

    run("retrain --clips ~/sorted/* --epochs 2 --output ~/store")
    run(
        "label-audio --recordings ~/sorted/0/bo --decode --mode naive --model ~/store --output ~/labels"
    )
    assert to_sorted_tuples(
        StoredTable(spark, tmp_path / "labels/segments").read(), "label"
    ) == [("bo",)]


@pytest.mark.parametrize(
    "line, table",
    [
        ("resample --recordings @/recordings.parquet --rate 100", ""),
        ("update-annotations --annotations @/annotation_files.parquet", ""),
        ("prepare-corpus --corpus @/corpus_files.parquet --cap 20", "examples"),
        (
            "evaluate-chunks --chunks @/chunk_dataset.parquet --model @/model_classes.parquet",
            "confusion",
        ),
        (
            "follow-turns --source @/diarized_turns.parquet --recordings @/recordings.parquet",
            "index",
        ),
        ("follow-clips --source @/labeled_clips.parquet", "chunks"),
        ("follow-saves --source @/annotation_files.parquet", "documents"),
        (
            "follow-turn-scores --source @/turn_scores.parquet --turns @/diarized_turns.parquet",
            "votes",
        ),
        ("follow-window-scores --source @/window_scores.parquet", "segments"),
        (
            "follow-logits --source @/eval_logits.parquet --model @/model_classes.parquet",
            "measures",
        ),
        ("follow-confidence --source @/window_scores.parquet", "measures"),
        ("query --name runs.latest_checkpoints --data @", ""),
    ],
    ids=lambda text: text.partition(" ")[0],
)
def test_command_writes_plain_parquet(spark, tmp_path, run, line, table):
    run(f"{line} --output ~")
    assert not spark.read.parquet(str(tmp_path / table)).isEmpty()
