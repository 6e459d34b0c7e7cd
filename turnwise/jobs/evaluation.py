"""Evaluate models and write their reports."""

from pyspark.sql import DataFrame

from turnwise.functions.literals import text
from turnwise.functions.reports import EVALUATION_REPORT_TEMPLATE
from turnwise.jobs.preparation import CorpusSplit
from turnwise.models.run_folder import write_report
from turnwise.models.scoring import Classifier, score_audio, score_embeddings
from turnwise.operators.audio import extract_pcm
from turnwise.operators.frames import create_local_dataframe
from turnwise.operators.metrics import confusion_counts, compute_overall_metrics
from turnwise.operators.resampling import to_readable
from turnwise.operators.runs import compute_epoch_metrics, mark_latest
from turnwise.operators.splits import filter_split
from turnwise.session import run_concurrently
from turnwise.storage.folders import Location
from turnwise.storage.tables import Output, StoredTable

_METRICS_SCHEMA = (
    "n_clips BIGINT, n_skipped BIGINT, accuracy DOUBLE, weighted_precision DOUBLE, weighted_recall DOUBLE,"
    " loss DOUBLE"
)


def predict(examples: DataFrame, classifier: Classifier, *keep: str) -> DataFrame:
    """Score ``content`` if present, else ``embedding``. Return the ``keep`` columns, true_label and the prediction."""
    if "content" in examples.columns:
        return score_audio(
            extract_pcm(examples.selectExpr(*keep, "label AS true_label", "content")),
            classifier,
        )
    return score_embeddings(
        examples.selectExpr(*keep, "label AS true_label", "embedding"), classifier
    )


def predict_known(examples: DataFrame, classifier: Classifier, *keep: str) -> DataFrame:
    """Run ``predict`` for speakers in the classifier's label set, dropping examples that cannot be scored."""
    known_examples = examples.filter(
        f"label IN ({', '.join(map(text, classifier.labels))})"
    )
    return predict(known_examples, classifier, *keep).filter("pred_label IS NOT NULL")


def evaluate(
    examples: DataFrame,
    classifier: Classifier,
    output: Location,
    skip_unknown: bool = True,
) -> DataFrame:
    """Evaluate a classifier, overwrite results.md and the ``confusion`` table, and return the metrics.

    Examples that cannot be scored are counted in ``n_skipped``. Examples of speakers unknown to the
    classifier are also skipped, unless ``skip_unknown`` is False, in which case they count as misclassified.
    """
    out = Output.at(examples.sparkSession, output)
    predictions = (predict_known if skip_unknown else predict)(examples, classifier)

    def compute_metrics() -> dict:
        counts = confusion_counts(predictions.filter("pred_label IS NOT NULL"))
        return (
            compute_overall_metrics(out.table("confusion").replace(counts))
            .first()
            .asDict()
        )

    metrics, n_examples = run_concurrently(out.spark, compute_metrics, examples.count)
    write_report(out.folder, metrics)
    return create_local_dataframe(
        out.spark,
        [{**metrics, "n_skipped": n_examples - metrics["n_clips"]}],
        _METRICS_SCHEMA,
    )


def evaluate_corpus(
    files: DataFrame,
    classifier: Classifier,
    output: Location,
    split: str = "valid",
    split_config: CorpusSplit = CorpusSplit(),
) -> tuple[DataFrame, DataFrame]:
    """Rebuild a corpus's splits from the seed and evaluate on one. Return all clips and the metrics."""
    clips = split_config.assign(files)
    split_clips = filter_split(clips, split)
    examples = (
        split_clips
        if "embedding" in files.columns
        else to_readable(split_clips.select("label", "content"))
    )
    return clips, evaluate(examples, classifier, output, skip_unknown=False)


def record_epoch_history(predictions: DataFrame, output: Location) -> DataFrame:
    """Upsert the metrics and Markdown ``report`` for each run and epoch, and return the history table.

    Re-evaluating an epoch replaces its row. ``is_latest`` marks each run's highest epoch.
    """
    percentage_exprs = "100 * accuracy, 100 * weighted_precision, 100 * weighted_recall"
    report_expr = f"format_string({text(EVALUATION_REPORT_TEMPLATE)}, n_clips, {percentage_exprs}, loss) AS report"
    history = StoredTable(predictions.sparkSession, output)
    history.upsert(
        compute_epoch_metrics(predictions).selectExpr("*", report_expr),
        ["run_id", "epoch"],
    )
    return mark_latest(history.read())
