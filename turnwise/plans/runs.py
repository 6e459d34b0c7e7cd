"""Queries over the logs and directories of past training runs."""

from pyspark.sql import DataFrame, SparkSession

from turnwise.jobs.evaluation import record_epoch_history
from turnwise.operators.runs import (
    find_best_epochs,
    decode_logits,
    grade_predictions,
    last_epoch_by_speaker,
    find_resume_checkpoints,
)
from turnwise.plans.evaluation import (
    DECODED_LOGITS_SQL,
    MEETING_CLASSES_SQL,
    read_model,
)
from turnwise.sources.tables import read_table, stream_table
from turnwise.storage.scratch import scratch_folder
from turnwise.streaming.monitoring import current_metrics, follow_logits


def softmax_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode logged logits into predicted labels and class probabilities."""
    decoded = decode_logits(
        read_table(spark, data_dir, "eval_logits"), read_model(spark, data_dir).labels
    )
    return decoded.selectExpr(
        "prediction_id",
        "run_id",
        "epoch",
        "true_label",
        "pred_class",
        "pred_label",
        "pred_scores",
    )


def epoch_metric_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return validation metrics per run and epoch, and write a report for each."""
    return record_epoch_history(
        _load_graded_predictions(spark, data_dir), scratch_folder(spark, "epochs")
    ).drop("report")


def per_speaker_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-speaker precision and recall for the last epoch of each run."""
    return last_epoch_by_speaker(_load_graded_predictions(spark, data_dir)).selectExpr(
        "run_id",
        "label",
        "epoch",
        "n_true",
        "n_predicted",
        "n_right",
        "label_precision",
        "label_recall",
    )


def select_best_epochs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's best epoch by validation accuracy, with its archive path."""
    return find_best_epochs(
        _load_graded_predictions(spark, data_dir),
        read_table(spark, data_dir, "run_folders"),
    )


def latest_checkpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the checkpoint to resume from and the most recently written checkpoint for each run."""
    return find_resume_checkpoints(read_table(spark, data_dir, "run_folders"))


def stream_epoch_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each run's accuracy and loss from the logits stream and return the current metrics."""
    output_dir = scratch_folder(spark, "epochs")
    logits_stream = stream_table(spark, data_dir, "eval_logits")
    follow_logits(
        logits_stream, read_model(spark, data_dir).labels, output_dir
    ).awaitTermination()
    return current_metrics(spark, output_dir)


def _load_graded_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return grade_predictions(
        read_table(spark, data_dir, "eval_logits"), read_model(spark, data_dir).labels
    )


USABLE_LOGITS_SQL = f"""
SELECT DISTINCT * REPLACE (logits::DOUBLE[] AS logits) FROM eval_logits
WHERE len(logits) = (SELECT count(*) FROM ({MEETING_CLASSES_SQL}))
  AND len(list_filter(logits, lambda v: isfinite(v))) = len(logits)
"""

LOGGED_PREDICTIONS_SQL = DECODED_LOGITS_SQL.format(rows=USABLE_LOGITS_SQL)

NAMED_PREDICTIONS_SQL = f"""
SELECT prediction_id, run_id, epoch, true_label, pred_class, pred_label, pred_scores FROM ({LOGGED_PREDICTIONS_SQL})
"""

EPOCH_HISTORY_SQL = f"""
WITH scored AS (SELECT * FROM ({LOGGED_PREDICTIONS_SQL}) WHERE known),
precisions AS (
    SELECT run_id, epoch, pred_label AS true_label, avg((scored.true_label = pred_label)::INT) AS share
    FROM scored GROUP BY run_id, epoch, pred_label
)
SELECT run_id, epoch, count(*) AS n_clips, avg((true_label = pred_label)::INT) AS accuracy,
       avg(coalesce(share, 0)) AS weighted_precision, accuracy AS weighted_recall, avg(loss) AS loss,
       epoch = max(epoch) OVER (PARTITION BY run_id) AS is_latest
FROM scored LEFT JOIN precisions USING (run_id, epoch, true_label) GROUP BY run_id, epoch
"""

RUNNING_METRICS_SQL = f"""
SELECT run_id, epoch, count(*) AS n_clips, avg((true_label = pred_label)::INT) AS accuracy, avg(loss) AS loss,
       max(logged_at) AS last_logged_at
FROM ({LOGGED_PREDICTIONS_SQL}) WHERE known GROUP BY run_id, epoch
"""

SPEAKER_METRICS_SQL = f"""
WITH scored AS (
    SELECT * FROM ({LOGGED_PREDICTIONS_SQL}) WHERE known QUALIFY epoch = max(epoch) OVER (PARTITION BY run_id)
)
SELECT run_id, label, epoch, count(*) FILTER (true_label = label) AS n_true,
       count(*) FILTER (pred_label = label) AS n_predicted, count(*) FILTER (true_label = pred_label) AS n_right,
       coalesce(n_right / nullif(n_predicted, 0), 0) AS label_precision,
       coalesce(n_right / nullif(n_true, 0), 0) AS label_recall
FROM (SELECT *, unnest(list_distinct([true_label, pred_label])) AS label FROM scored) GROUP BY run_id, label, epoch
"""

BEST_EPOCHS_SQL = f"""
SELECT *, (SELECT min(path) FROM run_folders f
           WHERE f.run_id = runs.run_id AND string_split(path, '/')[-1] = 'final_epoch_' || best_epoch) AS archive_path
FROM (
    SELECT run_id, first(epoch ORDER BY accuracy DESC, epoch) AS best_epoch, max(accuracy) AS best_accuracy,
           max(epoch) AS last_epoch, first(accuracy ORDER BY epoch DESC) AS last_accuracy
    FROM ({RUNNING_METRICS_SQL}) GROUP BY run_id
) runs
"""

RESUME_POINTS_SQL = """
SELECT run_id, count(step) AS n_checkpoints, max(step) AS resume_step,
       first(path ORDER BY step DESC, path DESC) FILTER (step IS NOT NULL) AS resume_path,
       first(path ORDER BY modified_at DESC, step DESC, path DESC) FILTER (step IS NOT NULL) AS newest_path
FROM (SELECT *, try_cast(regexp_extract(path, '(?:^|/)checkpoint-([0-9]{1,18})$', 1) AS BIGINT) AS step
      FROM run_folders)
GROUP BY run_id
"""
