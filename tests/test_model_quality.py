"""Validate training and approximate queries on the sample tables using held-out accuracy or exact values."""

from dataclasses import replace

import numpy as np
import pytest

from tests.helpers import to_pandas, to_sorted_tuples
from turnwise.models.networks import softmax
from turnwise.models.speaker_model import SpeakerModel
from turnwise.operators.waveforms import Waveform
from turnwise.plans import annotations, evaluation, experiments, turns
from turnwise.sources.tables import read_table


@pytest.fixture(scope="module")
def embedded(duck):
    return duck.sql(evaluation.EMBEDDED_CHUNKS_SQL).df()


def held_out_accuracy(pdf, prediction_col="pred_label"):
    held_out_pdf = pdf[(pdf.split != "train") & pdf[prediction_col].notna()]
    return (held_out_pdf[prediction_col] == held_out_pdf.label).mean()


def assert_held_out_by_conversation(pdf):
    assert (pdf.groupby("conversation_id").split.nunique() == 1).all()
    assert (pdf.groupby("label").split.nunique() == 3).all()


def test_saved_transformer_matches_reference_implementation(spark, data_dir):
    model = SpeakerModel.from_transformer(read_table(spark, data_dir, "audio_model"))
    weights = model.encoder.tensors

    def layer_norm(x):
        return (x - x.mean(1, keepdims=True)) / np.sqrt(x.var(1, keepdims=True) + 1e-5)

    def compute_logits(samples, rate):
        frame_size = rate // 5
        frames = np.pad(samples, (0, -len(samples) % frame_size)).reshape(
            -1, frame_size
        )
        spectra = np.log(1 + 100 * np.abs(np.fft.fft(frames)[:, 1:25]) / frame_size)
        hidden = (
            spectra @ weights["input"]
            + weights["input_bias"]
            + weights["position"][: len(frames)]
        )
        normed = layer_norm(hidden)
        hidden = (
            hidden
            + softmax(normed @ weights["query"] @ (normed @ weights["key"]).T / 4)
            @ normed
            @ weights["value"]
            @ weights["output"]
        )
        hidden = (
            hidden
            + np.maximum(0, layer_norm(hidden) @ weights["up"] + weights["up_bias"])
            @ weights["down"]
            + weights["down_bias"]
        )
        return layer_norm(hidden).mean(0) @ weights["head"] + weights["head_bias"][0]

    rng = np.random.default_rng(0)
    clips = [
        Waveform(rng.normal(0, 0.2, n), rate)
        for n, rate in [(750, 250), (130, 400), (1, 250), (333, 250)]
    ]
    assert model.probabilities(clips) == pytest.approx(
        softmax(np.array([compute_logits(*clip) for clip in clips])), abs=1e-5
    )


def test_repeat_training_trials(spark, data_dir):
    trials_pdf = to_pandas(
        experiments.repeat_training_trials(spark, data_dir)
    ).sort_values("iteration")
    assert trials_pdf.model_name.tolist() == [
        f"trained-example-60-minutes-equalized-true-iter-{n}" for n in range(5)
    ]
    assert (
        trials_pdf[["n_train", "n_valid"]] % 12 == 0
    ).all().all() and trials_pdf.n_train.nunique() == 1
    assert (trials_pdf.accuracy > 0.9).all() and (
        trials_pdf.accuracy == trials_pdf.weighted_recall
    ).all()
    assert (trials_pdf.duration > 0).all()


def test_run_dataset_size_grid(spark, data_dir, embedded):
    summary_pdf = to_pandas(
        experiments.run_dataset_size_grid(spark, data_dir)
    ).sort_values("dataset_size")
    assert summary_pdf.n_chunks.tolist() == [450, 900, len(embedded.dropna())]
    assert summary_pdf.filter(like="mean_audio").sum(axis=1).tolist() == pytest.approx(
        (2 * summary_pdf.n_chunks / 12).tolist()
    )
    assert (
        summary_pdf.mean_accuracy > 0.9
    ).all() and not summary_pdf.equalized_data.any()


def assert_rank_within_half_a_percent(values, percentile, estimate, n):
    assert n == len(values) and estimate in set(values)
    assert (
        (values < estimate).mean() - 0.005
        <= percentile / 100
        <= (values <= estimate).mean() + 0.005
    )


def test_turn_length_quantiles(spark, data_dir, duck):
    lengths = (
        duck.sql(f"SELECT end_ms - start_ms AS ms FROM ({turns.VALID_TURNS_SQL})")
        .df()
        .ms
    )
    estimates = to_sorted_tuples(turns.approx_turn_length_quantiles(spark, data_dir))
    assert [row[0] for row in estimates] == [1, 5, 25, 50, 75, 95, 99]
    for estimate in estimates:
        assert_rank_within_half_a_percent(lengths, *estimate)


def test_confidence_quantiles(spark, data_dir, duck):
    top_speakers_pdf = duck.sql(turns.TOP_SPEAKERS_SQL).df()
    estimates = to_sorted_tuples(turns.approx_confidence_quantiles(spark, data_dir))
    assert len(estimates) == 5 * top_speakers_pdf.label.nunique()
    for label, *estimate in estimates:
        assert_rank_within_half_a_percent(
            top_speakers_pdf.score[top_speakers_pdf.label == label], *estimate
        )


def test_speaker_reach(spark, data_dir, duck):
    exact_counts = duck.sql(
        """
        SELECT label, count(DISTINCT recording_id), count(DISTINCT turn_id), max(scored_at)
        FROM turn_scores WHERE isfinite(score) AND score >= 0.85 GROUP BY label"""
    ).to_arrow_table()
    assert to_sorted_tuples(turns.approx_speaker_reach(spark, data_dir)) == [
        (
            label,
            pytest.approx(n_recordings, rel=0.03),
            pytest.approx(n_turns, rel=0.03),
            last_scored_at,
        )
        for label, n_recordings, n_turns, last_scored_at in to_sorted_tuples(
            exact_counts
        )
    ]
