"""Tests for stored audio, read back with the standard library, and for decoding and resampling known tones."""

import hashlib
import struct

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.helpers import (
    at,
    make_annotation_body,
    to_pandas,
    make_dataframe,
    parse_wav,
    make_speech_wav,
    to_sorted_tuples,
    write_file,
    write_table,
)
from turnwise.jobs.expansion import AnnotationChunkTable, expand_clips, expand_documents
from turnwise.jobs.labeling import label_from_audio
from turnwise.models.scoring import CustomClassifier
from turnwise.operators import audio, diarization
from turnwise.operators.diarization import diarize, diarize_with
from turnwise.operators.waveforms import Filterbank, Waveform
from turnwise.sources.files import (
    read_annotated_recordings,
    read_annotation_files,
    read_clip_folders,
    read_recordings,
)
from turnwise.storage.tables import Output, StoredTable

STEREO = make_speech_wav([("ada", 35), ("bo", 31.5)], rate=400, channels=2)
MONO = make_speech_wav([("émile", 4.5)], bits=8)


def make_recordings_df(spark, *contents):
    return make_dataframe(
        spark,
        "recordings",
        [(n, f"{n}/talk.v1.wav", at(0), content) for n, content in enumerate(contents)],
    )


def slice_wav(content, start_ms, end_ms):
    rate, channels, bits, samples = parse_wav(content)
    start_byte, end_byte = (
        ms * rate // 1000 * channels * bits // 8 for ms in (start_ms, end_ms)
    )
    return rate, channels, bits, samples[start_byte:end_byte]


def make_tone(frequency_hz, rate, seconds):
    return (
        0.5 * np.sin(2 * np.pi * frequency_hz * np.arange(int(rate * seconds)) / rate)
    ).astype(np.float32)


def test_annotation_files_expand_into_playable_chunks(spark, tmp_path):
    write_file(tmp_path / "audio/town hall.wav", STEREO)
    write_file(
        tmp_path / "notes/a/town hall.json",
        make_annotation_body(("Ada", 29, 31.5), indent=2).encode(),
    )
    write_file(
        tmp_path / "notes/b/town hall.json",
        make_annotation_body(("ADA", 1, 2), ("Bo", 5, 4)).encode(),
    )
    write_file(
        tmp_path / "notes/lost.json", make_annotation_body(("Ada", 0, 2)).encode()
    )
    recordings_df = read_recordings(spark, tmp_path / "audio")
    annotations_df = read_annotation_files(spark, tmp_path / "notes", recordings_df)
    expansion = expand_documents(annotations_df, recordings_df, tmp_path / "out")
    stored_chunks = to_sorted_tuples(
        expansion.dataset().join(expansion.audio(), "chunk_id"),
        "start_ms",
        "end_ms",
        "audio",
        "content",
    )
    assert [(name, parse_wav(content)) for _, _, name, content in stored_chunks] == [
        ("town hall-monologue_0-ada-chunk_0.wav", slice_wav(STEREO, 1000, 2000)),
        ("town hall-monologue_0-ada-chunk_0.wav", slice_wav(STEREO, 29000, 31000)),
        ("town hall-monologue_0-ada-chunk_1.wav", slice_wav(STEREO, 31000, 31500)),
    ]
    assert to_sorted_tuples(expansion.problems(), "status", "skipped") == [
        ("audio_missing", []),
        ("bad_monologues", [1]),
    ]
    with pytest.raises(FileExistsError):
        expand_documents(annotations_df, recordings_df, tmp_path / "out")
    with pytest.raises(NotADirectoryError):
        expand_documents(
            annotations_df, recordings_df, tmp_path / "notes/lost.json", overwrite=True
        )


def test_documents_can_be_paired_with_differently_named_recordings(spark, tmp_path):
    write_file(tmp_path / "take 2.wav", MONO)
    write_file(tmp_path / "budget.json", make_annotation_body(("Émile", 0, 2)).encode())
    annotations_df, recordings_df = read_annotated_recordings(
        spark, {tmp_path / "budget.json": tmp_path / "take 2.wav"}
    )
    chunks_df = expand_documents(
        annotations_df, recordings_df, tmp_path / "out"
    ).dataset()
    assert to_sorted_tuples(chunks_df, "conversation_id", "audio") == [
        ("budget", "take 2-monologue_0-émile-chunk_0.wav")
    ]


def test_duplicate_recordings_do_not_duplicate_chunks(spark, tmp_path):
    recordings_df = make_dataframe(
        spark, "recordings", [(n, "a.wav", at(0), MONO) for n in (1, 2)]
    )
    annotations_df = make_dataframe(
        spark,
        "annotation_files",
        [("a.json", "a.wav", at(0), make_annotation_body(("Émile", 0, 2)))],
    )
    assert (
        expand_documents(annotations_df, recordings_df, tmp_path).dataset().count() == 1
    )


def test_chunk_table_ignores_stale_and_replayed_annotations(spark, tmp_path):
    def make_annotations_df(*rows):
        return make_dataframe(
            spark,
            "annotation_files",
            [(file, None, at(minute), body) for file, minute, body in rows],
        )

    initial_df = make_annotations_df(
        ("a", 1, make_annotation_body(("ada", 0, 6))),
        ("b", 1, make_annotation_body(("bo", 0, 1))),
    )
    updates_df = make_annotations_df(
        ("a", 2, make_annotation_body(("ada", 0, 3), ("bo", 3, 4))), ("b", 2, None)
    )
    table = AnnotationChunkTable(StoredTable(spark, tmp_path))
    assert set(to_pandas(table.apply(initial_df)).outcome) == {"inserted"}
    outcomes = [row[3] for row in to_sorted_tuples(table.apply(updates_df))]
    assert outcomes == ["unchanged", "updated", "deleted", "inserted", "deleted"]
    for replayed_df in (updates_df, initial_df):
        assert to_pandas(table.apply(replayed_df)).outcome.tolist() == ["unchanged"] * 3


def test_features_are_invariant_to_sample_rate_amplitude_and_batch():
    filterbank = Filterbank()
    clips = [
        Waveform(make_tone(40, 250, 2), 250),
        Waveform(make_tone(40, 8000, 1) / 9, 8000),
        Waveform(make_tone(90, 250, 2), 250),
    ]
    low_features, quiet_low_features, high_features, empty_features = filterbank(
        [*clips, Waveform(np.zeros(0), 250)]
    )
    assert (
        low_features @ quiet_low_features / filterbank.bands > 0.99
        and low_features @ high_features / filterbank.bands < 0.1
    )
    assert not empty_features.any()
    assert filterbank(clips[2:])[0] == pytest.approx(high_features)


@pytest.mark.parametrize("page_steps", [600, 30])
def test_diarizer_detects_pauses_and_recurring_speakers(spark, monkeypatch, page_steps):
    monkeypatch.setattr(diarization, "PAGE_STEPS", page_steps)
    speech_wav = make_speech_wav(
        [("bo", 100), (None, 1), ("ada", 2), ("émile", 60), ("bo", 1.5)]
    )
    turns_pdf = to_pandas(
        diarize(
            make_recordings_df(spark, speech_wav, None, make_speech_wav([(None, 3)]))
        )
    ).sort_values("start_s")
    assert turns_pdf[["start_s", "end_s", "speaker"]].values.tolist() == [
        [0, 100, "SPEAKER_00"],
        [101, 103, "SPEAKER_01"],
        [103, 163, "SPEAKER_02"],
        [163, 164.5, "SPEAKER_00"],
    ]


def test_diarizer_covers_full_recording_duration(spark):
    turns_df = diarize(
        make_recordings_df(
            spark,
            *(make_speech_wav([("ada", seconds)]) for seconds in (10.4, 3.004, 0.2)),
        )
    )
    assert to_sorted_tuples(turns_df, "recording_id", "start_s", "end_s") == [
        (0, 0, 10.4),
        (1, 0, 3.004),
        (2, 0, 0.2),
    ]


def test_recordings_are_diarized_independently(spark):
    wideband_wav = make_speech_wav(
        [((300, 1200), 2), ((700, 3000), 2), ("ada", 1), ("bo", 1)], rate=16_000
    )
    expected = [
        (0, 2, "SPEAKER_00"),
        (2, 4, "SPEAKER_01"),
        (4, 5, "SPEAKER_02"),
        (5, 6, "SPEAKER_03"),
    ]
    for other_wavs in ([], [MONO, MONO]):
        turns_df = diarize(make_recordings_df(spark, wideband_wav, *other_wavs)).where(
            "recording_id = 0"
        )
        assert to_sorted_tuples(turns_df, "start_s", "end_s", "speaker") == expected


@pytest.mark.parametrize(
    "mode, expected",
    [
        ("naive", [(0, 4000, "ada"), (6000, 8600, "bo")]),
        (
            "diarize",
            [
                (0, 4000, "ada"),
                (4000, 6000, None),
                (6000, 20_000, "bo"),
                (20_000, 30_000, None),
            ],
        ),
    ],
)
def test_custom_diarizer_and_classifier_label_recordings(
    spark, tmp_path, mode, expected
):
    def diarizer(waveform):
        bounds = [0, 1.5, 4, 6, 20, 30]
        return [
            (start, end, f"at {waveform.rate} Hz")
            for start, end in zip(bounds, bounds[1:])
        ]

    def classifier(waveforms):
        peaks = [
            np.abs(np.fft.rfft(samples[:rate], rate))[[35, 20]] + 0.01
            for samples, rate in waveforms
        ]
        return np.array([peak / peak.sum() for peak in peaks])

    recordings_df = make_recordings_df(
        spark, make_speech_wav([("ada", 4), (None, 2), ("bo", 2.6)]), b"RIFF"
    )
    turns_df = diarize_with(recordings_df, lambda: diarizer)
    custom_classifier = CustomClassifier(["bo", "ada"], lambda: classifier)
    segments_df, _ = label_from_audio(
        recordings_df, custom_classifier, tmp_path, mode, turns_df
    )
    assert to_sorted_tuples(segments_df, "start_ms", "end_ms", "label") == expected
    problems_df = Output.at(spark, tmp_path).table("problems").read()
    assert to_sorted_tuples(problems_df, "recording_id", "status") == [
        (1, "audio_unreadable")
    ]
