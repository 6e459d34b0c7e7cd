"""Classification metrics for predictions with true_label, pred_label and ``p_true`` columns."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from turnwise.functions.literals import double_literal, string_array_literal
from turnwise.functions.numbers import round_for_comparison, log_loss
from turnwise.operators.frames import over, summarize

LOSS = log_loss("p_true")
ACCURACY = "avg(int(true_label = pred_label))"


def confusion_counts(predictions: DataFrame, *group_by: str) -> DataFrame:
    """Compute the count ``n`` and total ``loss`` for each observed pair of true and predicted labels."""
    return summarize(
        predictions,
        [*group_by, "true_label", "pred_label"],
        "count(*) AS n",
        f"sum({LOSS}) AS loss",
    )


def compute_label_metrics(confusion: DataFrame, *group_by: str) -> DataFrame:
    """Compute counts, precision, recall and total loss for each true or predicted label."""
    unpivoted = confusion.selectExpr(
        "*", "posexplode(array(true_label, pred_label)) AS (role, label)"
    )
    label_totals = summarize(
        unpivoted,
        [*group_by, "label"],
        "sum(IF(role = 0, n, 0)) AS n_true",
        "sum(IF(role = 1, n, 0)) AS n_predicted",
        "sum(IF(role = 0 AND true_label = pred_label, n, 0)) AS n_right",
        "sum(IF(role = 0, loss, 0)) AS loss",
    )
    return label_totals.selectExpr(
        "*",
        "n_right / greatest(n_predicted, 1) AS label_precision",
        "n_right / greatest(n_true, 1) AS label_recall",
    )


def compute_overall_metrics(confusion: DataFrame, *group_by: str) -> DataFrame:
    """Compute n_clips, accuracy, mean loss, and support-weighted precision and recall."""
    return summarize(
        compute_label_metrics(confusion, *group_by),
        group_by,
        "coalesce(sum(n_true), 0) AS n_clips",
        "sum(n_right) / sum(n_true) AS accuracy",
        "sum(n_true * label_precision) / sum(n_true) AS weighted_precision",
        "sum(n_right) / sum(n_true) AS weighted_recall",
        "sum(loss) / sum(n_true) AS loss",
    )


def densify_confusion_matrix(confusion: DataFrame, labels: Sequence[str]) -> DataFrame:
    """Zero-fill the confusion matrix for a model's ``labels`` and add each cell's share of its true label."""
    true_labels = confusion.sparkSession.range(len(labels)).selectExpr(
        f"{string_array_literal(labels)}[id] AS true_label"
    )
    zero_counts = true_labels.selectExpr(
        "true_label",
        f"explode({string_array_literal(labels)}) AS pred_label",
        "0L AS n",
    )
    counts = summarize(
        confusion.drop("loss").unionByName(zero_counts),
        ["true_label", "pred_label"],
        "sum(n) AS n_chunks",
    )
    return counts.selectExpr(
        "*",
        f"try_divide(n_chunks, sum(n_chunks) {over(['true_label'])}) AS share_of_true",
    )


def compute_conversation_metrics(predictions: DataFrame) -> DataFrame:
    """Compute n_chunks, n_speakers, accuracy and mean loss per conversation."""
    speaker_totals = summarize(
        predictions.filter("conversation_id IS NOT NULL"),
        ["conversation_id", "true_label"],
        "count(*) AS n",
        "count_if(true_label = pred_label) AS n_right",
        f"sum({LOSS}) AS loss",
    )
    return summarize(
        speaker_totals,
        ["conversation_id"],
        "sum(n) AS n_chunks",
        "count(*) AS n_speakers",
        "sum(n_right) / sum(n) AS accuracy",
        "sum(loss) / sum(n) AS loss",
    )


def threshold_sweep(
    predictions: DataFrame, thresholds_pct: Sequence[int] = range(50, 100, 5)
) -> DataFrame:
    """Compute retained and correct prediction counts, coverage and accuracy at each confidence threshold."""
    scored = predictions.selectExpr(
        f"{round_for_comparison('score')} AS confidence",
        "true_label = pred_label AS is_right",
    )
    count_structs = ", ".join(
        f"struct({percent} AS threshold_pct, count_if(confidence >= {double_literal(percent / 100)}) AS n_kept,"
        f" count_if(is_right AND confidence >= {double_literal(percent / 100)}) AS n_right)"
        for percent in thresholds_pct
    )
    counts = summarize(
        scored, [], "count(*) AS n_scored", f"array({count_structs}) AS tallies"
    )
    return counts.selectExpr("n_scored", "inline(tallies)").selectExpr(
        "* EXCEPT (n_scored)",
        "try_divide(n_kept, n_scored) AS coverage",
        "try_divide(n_right, n_kept) AS accuracy",
    )
