"""Tests for training, checkpoints, scoring and reports, using small synthetic embeddings."""

import json
import re
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.helpers import at, to_pandas, make_dataframe, to_sorted_tuples
from turnwise.jobs.evaluation import evaluate, record_epoch_history
from turnwise.jobs.experiments import Grid, publish_trial_tables, run_experiment
from turnwise.models import speaker_model
from turnwise.models.centroids import (
    centroid_classes,
    centroid_model,
    classify_leave_one_conversation_out,
    mean_embeddings,
)
from turnwise.models.networks import softmax
from turnwise.models.regression import fit_softmax
from turnwise.models.scoring import CustomClassifier, score_embeddings
from turnwise.models.speaker_model import SpeakerModel
from turnwise.operators import clustering
from turnwise.operators.runs import grade_predictions
from turnwise.operators.trials import finished_trials, trial_summary
from turnwise.storage.folders import Folder

SPEAKERS = ("ada", "bo", "émile")


@pytest.fixture(scope="module")
def chunks(spark):
    noise = np.random.default_rng(0).normal(0, 0.6, (600, 16))
    rows = [
        (
            n,
            f"talk-{max(n // 30 - 9, 0)}",
            SPEAKERS[n % 3],
            f"{n}.wav",
            None,
            2.0,
            noise[n] + 2 * np.eye(16)[n % 3],
        )
        for n in range(600)
    ]
    return make_dataframe(spark, "chunk_dataset", rows)


def weights_are_close(a, b):
    return all(
        np.allclose(a.parameters[name], b.parameters[name], atol=1e-9)
        for name in a.parameters
    )


def list_checkpoint_epochs(folder):
    return sorted(
        json.loads(path.read_text())["epoch"]
        for path in folder.glob("checkpoint-*/state.json")
    )


@pytest.mark.parametrize("batch_size", [1, 2, 100])
def test_custom_classifier_scores_valid_rows_for_any_batch_size(spark, batch_size):
    def predict_identity(embeddings):
        assert 0 < len(embeddings) <= batch_size
        return embeddings

    embeddings_df = spark.sql(
        "VALUES (1, 'b', array(.25F, .75F)), (2, 'b', NULL), (3, 'a', array(1F)), (4, 'a', array(1F, NULL)),"
        " (5, 'c', array(.5F, .5F)) AS t(id, true_label, embedding)"
    ).coalesce(1)
    scored_df = score_embeddings(
        embeddings_df,
        CustomClassifier(["a", "b"], lambda: predict_identity, 2, batch_size),
        all_scores=True,
    )
    assert [row[2:] for row in to_sorted_tuples(scored_df)] == [
        ("b", 0.75, 0.75, [0.25, 0.75]),
        *[(None,) * 4] * 3,
        ("a", 0.5, 0.0, [0.5, 0.5]),
    ]


def test_evaluation_without_known_speakers_returns_null_metrics(chunks, tmp_path):
    unrelated_model = SpeakerModel.linear(["zoe"], np.zeros((1, 16)), [0])
    assert to_sorted_tuples(evaluate(chunks, unrelated_model, tmp_path)) == [
        (0, 600, None, None, None, None)
    ]


def test_saved_centroid_model_predicts_nearest_centroid(spark, chunks, tmp_path):
    centroid_model(mean_embeddings(chunks)).save(Folder.at(spark, tmp_path))
    pdf = to_pandas(chunks)
    embeddings = np.stack(pdf.embedding).astype(float)
    distances = np.stack(
        [
            ((embeddings - embeddings[pdf.label == name].mean(0)) ** 2).sum(1)
            for name in SPEAKERS
        ],
        1,
    )
    assert SpeakerModel.load(Folder.at(spark, tmp_path)).probabilities(
        embeddings
    ) == pytest.approx(softmax(-distances))


def test_class_limit_applies_to_model_but_not_centroid_table(chunks, monkeypatch):
    with monkeypatch.context() as patch:
        patch.setattr(speaker_model, "MAX_CLASSES", 2)
        with pytest.raises(ValueError, match="at most 2"):
            centroid_model(mean_embeddings(chunks))
        classes_df = centroid_classes(mean_embeddings(chunks), "many")
        assert classes_df.count() == 3
    assert SpeakerModel.from_table(classes_df, "many").head == pytest.approx(
        centroid_model(mean_embeddings(chunks)).head
    )


def test_single_conversation_yields_null_predictions_and_single_speaker_yields_zero_weights(
    chunks,
):
    scored_pdf = to_pandas(
        classify_leave_one_conversation_out(chunks.where("conversation_id = 'talk-1'"))
    )
    assert (
        len(scored_pdf) == 30
        and scored_pdf.pred_label.isna().all()
        and scored_pdf.score.isna().all()
    )
    model, counts = fit_softmax(chunks.where("label = 'bo'"))
    assert counts == {"bo": 200} and not model.parameters["weights"].any()


def test_100_distinct_voices_produce_100_clusters(spark):
    embedding_expr = "transform(sequence(0, 99), i -> float(i = id % 100)) AS embedding"
    clustered_pdf = to_pandas(
        clustering.cluster_voices(
            spark.range(700).selectExpr("1 talk", "id", embedding_expr), "talk", "id"
        )
    )
    assert (
        len(clustered_pdf) == 700
        and (clustered_pdf.cluster_no == clustered_pdf.id % 100).all()
    )


def test_trial_tables_are_written_in_order(spark, tmp_path):
    configs = [(2, "30-minutes"), (1, "60-minutes"), (1, "15-minutes")]
    trials = [
        (n, *config, False, 0, 0.94, 1, 0.0071, 101.4, at(0))
        for n, config in enumerate(configs)
    ]
    trials_df = make_dataframe(spark, "trial_scores", trials)
    publish_trial_tables(trial_summary(finished_trials(trials_df)), tmp_path / "tables")
    text = "".join(
        path.read_text("utf-8") for path in sorted(tmp_path.glob("tables/part-*"))
    )
    assert re.findall(r"^\| (\d) \| (\d\d)", text, re.MULTILINE) == [
        ("1", "15"),
        ("1", "60"),
        ("2", "30"),
    ]
    assert text.count("| experiment_id |") == 2
    assert text.count("| 0.94 ± 0.0 | 1.0 ± 0.0 | 0.007 ± 0.0 | 101 ± 0 |") == 3


def test_reevaluating_epoch_replaces_its_history_entry(spark, tmp_path):
    def make_predictions_df(*rows):
        logits_df = make_dataframe(
            spark,
            "eval_logits",
            [(epoch, 1, epoch, "ada", logits, at(0)) for epoch, logits in rows],
        )
        return grade_predictions(logits_df, ["ada", "bo"])

    record_epoch_history(make_predictions_df((1, [0, 1]), (2, [0, 1])), tmp_path)
    history = to_sorted_tuples(
        record_epoch_history(make_predictions_df((1, [1, 0])), tmp_path),
        "epoch",
        "accuracy",
        "is_latest",
        "report",
    )
    assert [row[:3] for row in history] == [(1, 1.0, False), (2, 0.0, True)]
    assert "| Accuracy | 100.00 % |" in history[0][3]
