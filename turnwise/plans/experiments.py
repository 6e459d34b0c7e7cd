"""Queries that run dataset-size experiments and summarize past runs."""

from pyspark.sql import DataFrame, SparkSession

from turnwise.jobs.experiments import Grid, publish_trial_tables, run_experiment
from turnwise.operators.trials import (
    finished_trials,
    trial_summary,
    find_pending_trials,
)
from turnwise.sources.tables import read_table
from turnwise.storage.scratch import scratch_folder
from turnwise.storage.tables import StoredTable


def repeat_training_trials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train five models on one class-balanced split of all chunks to measure run-to-run variance."""
    chunks = read_table(spark, data_dir, "chunk_dataset")
    grid = Grid({"60-minutes": None}, equalize=True)
    experiment = run_experiment(chunks, scratch_folder(spark, "experiment"), grid)
    return experiment.trials.drop("dataset_size", "equalized_data")


def run_dataset_size_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train five models on each of three dataset sizes and summarize the metrics by size."""
    summary = run_experiment(
        read_table(spark, data_dir, "chunk_dataset"),
        scratch_folder(spark, "experiment"),
    ).summary
    return summary.selectExpr(
        "dataset_size",
        "equalized_data",
        "* EXCEPT (dataset_size, equalized_data, n_trials)",
    )


def summarize_trials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the mean and standard deviation of logged trial metrics per experiment and dataset size."""
    summary = trial_summary(
        finished_trials(read_table(spark, data_dir, "trial_scores"))
    )
    return StoredTable(spark, scratch_folder(spark, "trial-summary")).replace(summary)


def render_trial_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format logged trial metrics as "mean ± stddev" strings and write them as Markdown tables."""
    summary = trial_summary(
        finished_trials(read_table(spark, data_dir, "trial_scores"))
    )
    return publish_trial_tables(summary, scratch_folder(spark, "trial-tables"))


def pending_trials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trials of each experiment that still need to run after interruptions or crashes."""
    return find_pending_trials(read_table(spark, data_dir, "trial_scores"))


FINISHED_TRIALS_SQL = """
SELECT * FROM trial_scores
WHERE isfinite(accuracy) AND isfinite(weighted_precision) AND isfinite(weighted_recall) AND isfinite(duration)
QUALIFY row_number() OVER (
    PARTITION BY experiment_id, dataset_size, equalized_data, iteration ORDER BY finished_at DESC, trial_id DESC) = 1
"""

TRIAL_SUMMARY_SQL = f"""
SELECT experiment_id, dataset_size, equalized_data, count(*) AS n_trials,
       avg(accuracy) AS mean_accuracy, stddev_pop(accuracy) AS std_accuracy,
       avg(weighted_precision) AS mean_precision, stddev_pop(weighted_precision) AS std_precision,
       avg(weighted_recall) AS mean_recall, stddev_pop(weighted_recall) AS std_recall,
       avg(duration) AS mean_duration, stddev_pop(duration) AS std_duration
FROM ({FINISHED_TRIALS_SQL}) GROUP BY ALL
"""

TRIAL_TABLE_SQL = f"""
SELECT experiment_id, dataset_size, equalized_data,
       round(mean_accuracy, 3) || ' ± ' || round(std_accuracy, 3) AS mean_accuracy,
       round(mean_precision, 3) || ' ± ' || round(std_precision, 3) AS mean_precision,
       round(mean_recall, 3) || ' ± ' || round(std_recall, 3) AS mean_recall,
       round_even(mean_duration, 0)::BIGINT || ' ± ' || round_even(std_duration, 0)::BIGINT
           AS mean_training_duration_seconds
FROM ({TRIAL_SUMMARY_SQL})
"""

PENDING_TRIALS_SQL = f"""
WITH sizes AS (
    SELECT *, unnest(['15-minutes', '30-minutes', '60-minutes']) AS dataset_size
    FROM (SELECT DISTINCT experiment_id, equalized_data FROM trial_scores)
)
SELECT experiment_id, equalized_data, dataset_size, iteration, count(DISTINCT trial_id) AS n_attempts,
       concat('trained-example-', dataset_size, '-equalized-', equalized_data, '-iter-', iteration) AS model_name
FROM (SELECT *, unnest([0, 1, 2, 3, 4]) AS iteration FROM sizes)
ANTI JOIN ({FINISHED_TRIALS_SQL}) USING (experiment_id, equalized_data, dataset_size, iteration)
LEFT JOIN trial_scores USING (experiment_id, equalized_data, dataset_size, iteration)
GROUP BY ALL
"""
