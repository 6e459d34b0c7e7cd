"""Streaming metrics for model training and inference."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from turnwise.functions.literals import double_literal
from turnwise.functions.numbers import finite
from turnwise.functions.times import utc_date
from turnwise.operators.frames import summarize
from turnwise.operators.metrics import ACCURACY, LOSS
from turnwise.operators.runs import grade_predictions
from turnwise.settings import CONFIDENCE_THRESHOLD
from turnwise.storage.folders import Location
from turnwise.storage.tables import Output
from turnwise.streaming.runner import start_upsert_query


def follow_logits(
    logits: DataFrame, labels: Sequence[str], output: Location, every: str | None = None
) -> StreamingQuery:
    """Maintain the ``measures`` table: running validation accuracy and loss per run and epoch."""
    metrics = summarize(
        grade_predictions(logits, labels),
        ["run_id", "epoch"],
        "count(*) AS n_clips",
        f"{ACCURACY} AS accuracy",
        f"avg({LOSS}) AS loss",
        "max(logged_at) AS last_logged_at",
    )
    return start_upsert_query(metrics, "measures", ["run_id", "epoch"], output, every)


def follow_confidence(
    scores: DataFrame,
    output: Location,
    threshold: float = CONFIDENCE_THRESHOLD,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain the ``measures`` table: counts of confident window predictions per UTC day and speaker."""
    valid_scores = scores.filter(f"label IS NOT NULL AND {finite('score')}")
    metrics = summarize(
        valid_scores.dropDuplicates(["recording_id", "window_no", "scored_at"]),
        [f"{utc_date('scored_at')} AS scored_day", "label"],
        "count(*) AS n_scored",
        f"count_if(score >= {double_literal(threshold)}) AS n_confident",
        "avg(score) AS mean_score",
    )
    return start_upsert_query(
        metrics, "measures", ["scored_day", "label"], output, every
    )


def current_metrics(spark: SparkSession, output: Location) -> DataFrame:
    """Return the metrics written by ``follow_logits`` or ``follow_confidence``."""
    return Output.at(spark, output).table("measures").read()
