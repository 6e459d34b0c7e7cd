"""Queries that apply and evaluate the models saved in ``model_classes``."""

from pyspark.sql import DataFrame, SparkSession

from turnwise.jobs.evaluation import evaluate, evaluate_corpus, predict, predict_known
from turnwise.models.scoring import Classifier, score_embeddings
from turnwise.models.speaker_model import SpeakerModel
from turnwise.operators.metrics import (
    confusion_counts,
    densify_confusion_matrix,
    compute_conversation_metrics,
    threshold_sweep,
)
from turnwise.sources.chunks import filter_embedded_chunks
from turnwise.sources.tables import read_table
from turnwise.storage.scratch import scratch_folder


def read_model(
    spark: SparkSession, data_dir: str, name: str = "meeting"
) -> SpeakerModel:
    """Load a saved model: ``meeting`` for the chunks and logs, ``corpus`` for the corpus."""
    return SpeakerModel.from_table(read_table(spark, data_dir, "model_classes"), name)


def score_chunks(
    spark: SparkSession, data_dir: str, classifier: Classifier | None = None
) -> DataFrame:
    """Return all class probabilities for each chunk, using ``classifier`` or the meeting model by default."""
    chunks = filter_embedded_chunks(
        read_table(spark, data_dir, "chunk_dataset")
    ).select("chunk_id", "label", "embedding")
    scored = score_embeddings(
        chunks, classifier or read_model(spark, data_dir), all_scores=True
    )
    return scored.selectExpr(
        "chunk_id", "label AS true_label", "pred_label", "pred_scores"
    )


def evaluate_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the meeting model's accuracy, precision, recall and loss on all chunks, and write a report."""
    chunks = read_table(spark, data_dir, "chunk_dataset")
    metrics = evaluate(
        chunks, read_model(spark, data_dir), scratch_folder(spark, "evaluation")
    )
    return metrics.withColumnRenamed("n_clips", "n_chunks")


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the meeting model's confusion matrix, with one row per pair of true and predicted labels."""
    model = read_model(spark, data_dir)
    predictions = predict_known(read_table(spark, data_dir, "chunk_dataset"), model)
    return densify_confusion_matrix(confusion_counts(predictions), model.labels)


def accuracy_by_conversation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the meeting model's accuracy and loss per conversation, to help spot poor recording conditions."""
    chunks = read_table(spark, data_dir, "chunk_dataset")
    return compute_conversation_metrics(
        predict_known(chunks, read_model(spark, data_dir), "conversation_id")
    )


def sweep_confidence_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the trade-off between coverage and accuracy across confidence thresholds."""
    return threshold_sweep(
        predict_known(
            read_table(spark, data_dir, "chunk_dataset"), read_model(spark, data_dir)
        )
    )


def evaluate_archived_corpus_model(
    spark: SparkSession, data_dir: str, split: str = "valid"
) -> DataFrame:
    """Return the corpus model's prediction for every clip and write a report on the reconstructed ``split``."""
    files = read_table(spark, data_dir, "corpus_files")
    model = read_model(spark, data_dir, "corpus")
    clips, _ = evaluate_corpus(files, model, scratch_folder(spark, "evaluation"), split)
    predictions = predict(clips, model, "path", "conversation_id", "split")
    return predictions.selectExpr(
        "path",
        "true_label AS label",
        "conversation_id",
        "split",
        "pred_label",
        "p_true",
    )


MEETING_CLASSES_SQL = "SELECT * FROM model_classes WHERE model_name = 'meeting'"

EMBEDDED_CHUNKS_SQL = """
SELECT chunk_id, conversation_id, label, embedding::DOUBLE[] AS embedding FROM chunk_dataset
WHERE len(embedding) = 16 AND len(list_filter(embedding, lambda v: isfinite(v))) = 16
"""

# Adds predictions to the {rows} subquery, which must have true_label and logits columns.
DECODED_LOGITS_SQL = f"""
SELECT *, list_transform(powers, lambda p: p / list_sum(powers)) AS pred_scores,
       (list_position(logits, list_max(logits)) - 1)::INT AS pred_class, labels[pred_class + 1] AS pred_label,
       list_contains(labels, true_label) AS known,
       -ln(greatest(powers[list_position(labels, true_label)] / list_sum(powers), 1e-15)) AS loss
FROM (
    SELECT *, list_transform(logits, lambda v: exp(v - list_max(logits))) AS powers,
           (SELECT list(label ORDER BY class_no) FROM ({MEETING_CLASSES_SQL})) AS labels
    FROM ({{rows}})
)
"""

CHUNK_LOGITS_SQL = f"""
SELECT chunk_id, conversation_id, label AS true_label,
       list_transform(classes, lambda c: list_dot_product(c.weights::DOUBLE[], embedding) + c.bias) AS logits
FROM (SELECT *, (SELECT list(m ORDER BY class_no) FROM ({MEETING_CLASSES_SQL}) m) AS classes
      FROM ({EMBEDDED_CHUNKS_SQL}))
"""

CHUNK_PREDICTIONS_SQL = DECODED_LOGITS_SQL.format(rows=CHUNK_LOGITS_SQL)

CHUNK_SCORES_SQL = f"SELECT chunk_id, true_label, pred_label, pred_scores FROM ({CHUNK_PREDICTIONS_SQL})"

MODEL_METRICS_SQL = f"""
WITH scored AS (SELECT * FROM ({CHUNK_PREDICTIONS_SQL}) WHERE known),
precisions AS (SELECT pred_label AS label, avg((true_label = pred_label)::INT) AS share FROM scored GROUP BY ALL)
SELECT count(*) AS n_chunks, (SELECT count(*) FROM chunk_dataset) - count(*) AS n_skipped,
       avg((true_label = pred_label)::INT) AS accuracy, avg(coalesce(share, 0)) AS weighted_precision,
       accuracy AS weighted_recall, avg(loss) AS loss
FROM scored LEFT JOIN precisions ON label = true_label
"""

CONFUSION_MATRIX_SQL = f"""
WITH cells AS (
    SELECT label AS true_label, unnest((SELECT list(label) FROM ({MEETING_CLASSES_SQL}))) AS pred_label
    FROM ({MEETING_CLASSES_SQL})
)
SELECT true_label, pred_label, count(chunk_id) AS n_chunks,
       n_chunks / nullif(sum(n_chunks) OVER (PARTITION BY true_label), 0) AS share_of_true
FROM cells LEFT JOIN ({CHUNK_PREDICTIONS_SQL}) USING (true_label, pred_label) GROUP BY true_label, pred_label
"""

CONVERSATION_METRICS_SQL = f"""
SELECT conversation_id, count(*) AS n_chunks, count(DISTINCT true_label) AS n_speakers,
       avg((true_label = pred_label)::INT) AS accuracy, avg(loss) AS loss
FROM ({CHUNK_PREDICTIONS_SQL}) WHERE known AND conversation_id IS NOT NULL GROUP BY conversation_id
"""

THRESHOLD_SWEEP_SQL = f"""
SELECT threshold_pct::INT AS threshold_pct, count(*) FILTER (kept) AS n_kept,
       count(*) FILTER (kept AND true_label = pred_label) AS n_right,
       n_kept / nullif(count(kept), 0) AS coverage, n_right / nullif(n_kept, 0) AS accuracy
FROM (
    SELECT *, round(list_max(pred_scores), 9) >= threshold_pct / 100 AS kept
    FROM range(50, 100, 5) thresholds(threshold_pct) LEFT JOIN ({CHUNK_PREDICTIONS_SQL}) ON known
) GROUP BY threshold_pct
"""
