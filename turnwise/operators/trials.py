"""Summarize metrics across repeated training trials and find pending trials."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from turnwise.functions.literals import text, string_array_literal
from turnwise.functions.names import TRIAL_NAME_FORMAT
from turnwise.functions.numbers import finite
from turnwise.functions.reports import format_mean_std, format_decimal, format_integer
from turnwise.operators.frames import over, summarize

# The dataset sizes of an experiment in two-second chunks; None uses the full dataset.
DATASET_SIZES = {"15-minutes": 450, "30-minutes": 900, "60-minutes": None}
DEFAULT_N_TRIALS = 5

SETTING_COLUMNS = ("experiment_id", "dataset_size", "equalized_data")

# Maps each summary metric name to its column in the trial log.
_METRIC_COLUMNS = {
    "accuracy": "accuracy",
    "precision": "weighted_precision",
    "recall": "weighted_recall",
    "duration": "duration",
}
_IS_FINISHED = " AND ".join(map(finite, _METRIC_COLUMNS.values()))


def finished_trials(trial_log: DataFrame) -> DataFrame:
    """Return the latest finished attempt for each setting and iteration."""
    latest = f"max_by(struct({', '.join(_METRIC_COLUMNS.values())}), struct(finished_at, trial_id)) AS trial"
    return summarize(
        trial_log.filter(_IS_FINISHED), [*SETTING_COLUMNS, "iteration"], latest
    ).selectExpr(*SETTING_COLUMNS, "trial.*")


def trial_summary(
    trials: DataFrame, group_cols: Sequence[str] = SETTING_COLUMNS
) -> DataFrame:
    """Compute n_trials and each metric's mean and population standard deviation per group."""
    aggregates = ["count(*) AS n_trials"]
    for name, column in _METRIC_COLUMNS.items():
        aggregates.append(f"avg({column}) AS mean_{name}")
        aggregates.append(
            f"IF(min({column}) = max({column}), 0D, stddev_pop({column})) AS std_{name}"
        )
    return summarize(trials, group_cols, *aggregates)


def format_summary(
    summary: DataFrame, group_cols: Sequence[str] = SETTING_COLUMNS
) -> DataFrame:
    """Format each metric's mean and standard deviation as one string, such as ``0.94 +/- 0.007``."""
    metric_exprs = (
        f"{format_mean_std(format_decimal(f'mean_{name}'), format_decimal(f'std_{name}'))} AS mean_{name}"
        for name in ("accuracy", "precision", "recall")
    )
    duration_expr = format_mean_std(
        format_integer("mean_duration"), format_integer("std_duration")
    )
    return summary.selectExpr(
        *group_cols, *metric_exprs, f"{duration_expr} AS mean_training_duration_seconds"
    )


def render_markdown_lines(formatted: DataFrame, group_col: str) -> DataFrame:
    """Render formatted summaries as ordered lines: one Markdown table per group, sorted by dataset size."""
    columns = formatted.columns
    header = text(f"\n| {' | '.join(columns)} |\n|{' --- |' * len(columns)}\n")
    cells = ", ".join(f"string({name})" for name in columns)
    numbered = formatted.selectExpr(
        "*",
        f"row_number() {over([group_col], 'dataset_size, equalized_data')} AS line_no",
    )
    line = f"concat(IF(line_no = 1, {header}, ''), '| ', concat_ws(' | ', {cells}), ' |') AS line"
    return numbered.orderBy(group_col, "line_no").selectExpr(line)


def find_pending_trials(
    trial_log: DataFrame,
    sizes: Sequence[str] = tuple(DATASET_SIZES),
    n_trials: int = DEFAULT_N_TRIALS,
) -> DataFrame:
    """Return each experiment's grid combinations that have no finished trial, with n_attempts and model_name."""
    grid_keys = ["experiment_id", "equalized_data", "dataset_size", "iteration"]
    attempts = summarize(
        trial_log,
        grid_keys,
        "count(DISTINCT trial_id) AS n_attempts",
        f"bool_or({_IS_FINISHED}) AS done",
    )
    grid = (
        trial_log.select("experiment_id", "equalized_data")
        .distinct()
        .selectExpr("*", f"explode({string_array_literal(sizes)}) AS dataset_size")
        .selectExpr("*", f"explode(sequence(0, {n_trials - 1})) AS iteration")
    )
    pending = grid.join(attempts, grid_keys, "left").filter("done IS NOT TRUE")
    return pending.selectExpr(
        *grid_keys,
        "coalesce(n_attempts, 0) AS n_attempts",
        f"format_string('{TRIAL_NAME_FORMAT}', dataset_size, equalized_data, iteration) AS model_name",
    )
