"""Test jobs with an exported ONNX model. The model is synthetic and measures the power of each speaker's low tone."""

import json

import numpy as np
import pytest

from tests.helpers import (
    SPEAKER_FREQUENCIES,
    at,
    to_pandas,
    make_dataframe,
    make_wav,
    make_speech_wav,
    to_sorted_tuples,
    write_file,
)
from turnwise.jobs.evaluation import evaluate
from turnwise.models.centroids import centroid_model, mean_embeddings
from turnwise.models.pretrained import PretrainedNetwork
from turnwise.storage.tables import StoredTable

SAMPLE_RATE = 500


def encode_varint(number):
    return (
        bytes([number])
        if number < 128
        else bytes([number % 128 + 128]) + encode_varint(number // 128)
    )


def encode_protobuf(*fields):
    """Encode (field number, integer or bytes) pairs as a protobuf message."""
    return b"".join(
        (
            encode_varint(8 * number) + encode_varint(value)
            if isinstance(value, int)
            else encode_varint(8 * number + 2) + sized(value)
        )
        for number, value in fields
    )


def sized(data):
    return encode_varint(len(data)) + data


def make_onnx_tone_model():
    """Build an ONNX model that computes (x @ cosines) ** 2 + (x @ sines) ** 2."""

    def make_node(op_type, a, b, output):
        return 1, encode_protobuf((1, a), (1, b), (2, output), (4, op_type))

    def make_initializer(name, matrix):
        return 5, encode_protobuf(
            *((1, n) for n in matrix.shape),
            (2, 1),
            (8, name),
            (9, matrix.astype("<f4").tobytes()),
        )

    def make_value_info(name):
        return encode_protobuf(
            (1, name), (2, encode_protobuf((1, encode_protobuf((1, 1)))))
        )

    angles = (
        2
        * np.pi
        * np.outer(
            np.arange(2 * SAMPLE_RATE) / SAMPLE_RATE,
            [low_hz for low_hz, _ in SPEAKER_FREQUENCIES.values()],
        )
    )
    graph = encode_protobuf(
        make_node(b"MatMul", b"x", b"cosines", b"c"),
        make_node(b"MatMul", b"x", b"sines", b"s"),
        make_node(b"Mul", b"c", b"c", b"cc"),
        make_node(b"Mul", b"s", b"s", b"ss"),
        make_node(b"Add", b"cc", b"ss", b"y"),
        make_initializer(b"cosines", np.cos(angles) / 100),
        make_initializer(b"sines", np.sin(angles) / 100),
        (11, make_value_info(b"x")),
        (12, make_value_info(b"y")),
    )
    return encode_protobuf((1, 8), (7, graph), (8, encode_protobuf((2, 17))))


@pytest.fixture
def export(tmp_path):
    export_dir = tmp_path / "export"
    write_file(export_dir / "model.onnx", make_onnx_tone_model())
    (export_dir / "config.json").write_text(
        json.dumps({"id2label": dict(enumerate(SPEAKER_FREQUENCIES))})
    )
    (export_dir / "preprocessor_config.json").write_text(
        json.dumps({"sampling_rate": SAMPLE_RATE, "do_normalize": True})
    )
    return export_dir


def test_exported_classifier_labels_recording_with_different_sample_rate(
    spark, tmp_path, export, run
):
    write_file(
        tmp_path / "new/a.wav",
        make_speech_wav([("émile", 40), (None, 2), ("bo", 3)], rate=250),
    )
    run("label-audio --mode naive --recordings ~/new --model ~/export --output ~/out")
    segments_df = StoredTable(spark, tmp_path / "out/segments").read()
    assert to_sorted_tuples(segments_df, "start_ms", "end_ms", "label") == [
        (0, 40_000, "émile"),
        (42_000, 45_000, "bo"),
    ]


def test_head_fits_on_full_clip_embeddings_from_exported_encoder(
    spark, tmp_path, export
):
    wav_by_label = {
        speaker.upper(): make_speech_wav([(None, 4), (speaker, 4)])
        for speaker in SPEAKER_FREQUENCIES
    } | {"empty": make_wav(b""), "lost": None}
    clips_df = make_dataframe(
        spark,
        "labeled_clips",
        [(label, at(0), content) for label, content in wav_by_label.items()],
    )
    labeled_df = clips_df.selectExpr("path AS label", "content").coalesce(1)
    encoder = PretrainedNetwork.load(spark, export)
    embedded_df = encoder.embed(labeled_df)
    assert [vector.argmax() for vector in to_pandas(embedded_df).embedding] == [
        0,
        1,
        2,
        0,
    ]
    head = centroid_model(mean_embeddings(embedded_df, width=3))
    metrics = evaluate(
        labeled_df, encoder.classifier(head), tmp_path / "report"
    ).first()
    assert (metrics.n_clips, metrics.n_skipped, metrics.accuracy) == (4, 1, 1.0)


def test_cli_trains_head_on_new_labels(spark, tmp_path, export, run):
    for conversation in range(3):
        for speaker, label in [("ada", "chair"), ("bo", "clerk")]:
            write_file(
                tmp_path / f"sorted/{conversation}/{label}/1.wav",
                make_speech_wav([(speaker, 8)], seed=conversation),
            )
    write_file(tmp_path / "new/a.wav", make_speech_wav([("bo", 4), ("ada", 2)]))
    run("expand-clips --clips ~/sorted/* --output ~/a")
    run("embed-chunks --chunks ~/a --audio ~/a --encoder ~/export --output ~/embedded")
    run("prepare-holdout --chunks ~/embedded --output ~/splits")
    run("train --dataset ~/splits --width 3 --epochs 2 --output ~/head")
    run(
        "label-audio --mode naive --recordings ~/new --encoder ~/export --model ~/head --output ~/out"
    )
    segments_df = StoredTable(spark, tmp_path / "out/segments").read()
    assert to_sorted_tuples(segments_df, "start_ms", "end_ms", "label") == [
        (0, 4000, "clerk"),
        (4000, 6000, "chair"),
    ]
