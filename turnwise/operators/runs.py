"""Analyze the prediction logs and output directories of training runs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from turnwise.functions.literals import string_array_literal
from turnwise.functions.names import ARCHIVE_PREFIX, CHECKPOINT_PREFIX, file_name
from turnwise.functions.numbers import softmax, softmax_at, is_valid_vector
from turnwise.operators.frames import over, summarize
from turnwise.operators.metrics import (
    ACCURACY,
    confusion_counts,
    compute_label_metrics,
    compute_overall_metrics,
)


def decode_logits(prediction_log: DataFrame, labels: Sequence[str]) -> DataFrame:
    """Return valid, deduplicated predictions with pred_class, pred_label and ``pred_scores`` probabilities."""
    return _with_argmax(
        prediction_log.dropDuplicates(["prediction_id"]), labels
    ).selectExpr(
        "* EXCEPT (logits, top)",
        f"{string_array_literal(labels)}[pred_class] AS pred_label",
        f"{softmax('logits', 'top')} AS pred_scores",
    )


def grade_predictions(prediction_log: DataFrame, labels: Sequence[str]) -> DataFrame:
    """Return valid, deduplicated predictions for known speakers, with the true-class probability ``p_true``.

    Supports streaming input. Logits are reduced to scalars before deduplication, so they are never shuffled.
    """
    label_array = string_array_literal(labels)
    indexed = prediction_log.selectExpr(
        "*", f"int(array_position({label_array}, true_label)) - 1 AS true_class"
    )
    scored = _with_argmax(indexed.filter("true_class >= 0"), labels).selectExpr(
        "* EXCEPT (true_label, logits, top)",
        f"{softmax_at('logits', 'top', 'true_class')} AS p_true",
    )
    return scored.dropDuplicates(["prediction_id"]).selectExpr(
        "*",
        f"{label_array}[true_class] AS true_label",
        f"{label_array}[pred_class] AS pred_label",
    )


def compute_epoch_metrics(predictions: DataFrame) -> DataFrame:
    """Compute overall metrics for each run and epoch."""
    return compute_overall_metrics(
        confusion_counts(predictions, "run_id", "epoch"), "run_id", "epoch"
    )


def mark_latest(summaries: DataFrame) -> DataFrame:
    """Flag each run's highest epoch with ``is_latest``. Expects rows already aggregated by epoch."""
    return summaries.selectExpr(
        "*", f"epoch = max(epoch) {over(['run_id'])} AS is_latest"
    )


def last_epoch_by_speaker(predictions: DataFrame) -> DataFrame:
    """Compute per-speaker counts, precision and recall for each run's latest epoch."""
    confusion = mark_latest(confusion_counts(predictions, "run_id", "epoch"))
    return compute_label_metrics(confusion.filter("is_latest"), "run_id", "epoch").drop(
        "loss"
    )


def find_best_epochs(predictions: DataFrame, entries: DataFrame) -> DataFrame:
    """Return each run's most accurate epoch (earliest on ties), its archive path, and the run's last epoch."""
    runs = summarize(
        summarize(predictions, ["run_id", "epoch"], f"{ACCURACY} AS accuracy"),
        ["run_id"],
        "min_by(epoch, struct(-accuracy, epoch)) AS best_epoch",
        "max(accuracy) AS best_accuracy",
        "max(epoch) AS last_epoch",
        "max_by(accuracy, epoch) AS last_accuracy",
    )
    archives = summarize(
        entries.filter(f"startswith({file_name('path')}, '{ARCHIVE_PREFIX}')"),
        ["run_id", f"{file_name('path')} AS name"],
        "min(path) AS archive_path",
    )
    with_archive_name = runs.selectExpr(
        "*", f"concat('{ARCHIVE_PREFIX}', best_epoch) AS name"
    )
    return with_archive_name.join(archives, ["run_id", "name"], "left").drop("name")


def find_resume_checkpoints(entries: DataFrame) -> DataFrame:
    """Return each run's highest-step checkpoint and its most recently modified one, which may differ."""
    step_expr = rf"regexp_extract({file_name('path')}, r'^{CHECKPOINT_PREFIX}([0-9]{{1,18}})\z')"
    return summarize(
        entries.selectExpr("*", f"try_cast({step_expr} AS BIGINT) AS step"),
        ["run_id"],
        "count(step) AS n_checkpoints",
        "max(step) AS resume_step",
        "max_by(path, struct(step, path)) FILTER (WHERE step IS NOT NULL) AS resume_path",
        "max_by(path, struct(modified_at, step, path)) FILTER (WHERE step IS NOT NULL) AS newest_path",
    )


def _with_argmax(prediction_log: DataFrame, labels: Sequence[str]) -> DataFrame:
    return prediction_log.filter(is_valid_vector("logits", len(labels))).selectExpr(
        "*",
        "double(array_max(logits)) AS top",
        "int(array_position(logits, array_max(logits))) - 1 AS pred_class",
    )
