"""Measure how dataset size affects model performance, using repeated trials per sample size."""

from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from functools import partial, reduce
from itertools import product

from pyspark.sql import DataFrame

from turnwise.functions.literals import text
from turnwise.functions.names import TRIAL_NAME_FORMAT
from turnwise.jobs.preparation import Holdout
from turnwise.models.shards import Shards
from turnwise.models.training import Recipe, Run, train_runs
from turnwise.operators.audio import extract_readable_pcm
from turnwise.operators.frames import create_local_dataframe, summarize
from turnwise.operators.sampling import shuffle
from turnwise.operators.splits import audio_per_speaker
from turnwise.operators.trials import (
    DATASET_SIZES,
    DEFAULT_N_TRIALS,
    format_summary,
    render_markdown_lines,
    trial_summary,
)
from turnwise.operators.waveforms import Filterbank, with_features
from turnwise.session import run_concurrently
from turnwise.settings import EMBEDDING_WIDTH, EXPERIMENT_SEED, SPLITS
from turnwise.sources.chunks import filter_embedded_chunks
from turnwise.storage.folders import Folder, Location
from turnwise.storage.scratch import checkpoint
from turnwise.storage.tables import Output

_TRIALS_SCHEMA = (
    "dataset_size STRING, equalized_data BOOLEAN, iteration INT, model_name STRING, n_train BIGINT, n_valid BIGINT,"
    " accuracy DOUBLE, weighted_precision DOUBLE, weighted_recall DOUBLE, duration DOUBLE"
)
_CONFIG_COLUMNS = ("dataset_size", "equalized_data")


@dataclass(frozen=True)
class Grid:
    """Trial configuration. ``sizes`` maps each size name to a chunk count, or to None to use all chunks."""

    sizes: Mapping[str, int | None] = field(default_factory=DATASET_SIZES.copy)
    n_trials: int = DEFAULT_N_TRIALS
    seed: int = EXPERIMENT_SEED
    equalize: bool = False
    recipe: Recipe = Recipe()
    width: int = EMBEDDING_WIDTH


@dataclass(frozen=True)
class ExperimentResult:
    """Experiment metrics: ``trials`` has one row per trial and ``summary`` has one row per dataset size."""

    trials: DataFrame
    summary: DataFrame


def run_experiment(
    chunks: DataFrame,
    output: Location,
    grid: Grid = Grid(),
    audio: DataFrame | None = None,
) -> ExperimentResult:
    """Sample and split once per dataset size, then train several models and evaluate them on the validation split.

    Models train on the chunk embeddings, or on filterbank features if ``audio`` (chunk_id, content) is given.
    Writes one folder per model, the ``splits``, ``trials`` and ``summary`` tables, and summary.md to
    ``output``. When an interrupted job is rerun, each trial resumes from its own checkpoint.
    """
    out = Output.at(chunks.sparkSession, output)
    filterbank = None
    if audio is not None:
        pcm = extract_readable_pcm(audio.select("chunk_id", "content"))
        filterbank = Filterbank()
        chunks = checkpoint(
            chunks.drop("embedding").join(
                with_features(pcm, filterbank).hint("merge"), "chunk_id"
            )
        )
        grid = replace(grid, width=filterbank.width)

    embedded_chunks = filter_embedded_chunks(
        chunks, "conversation_id", "label", width=grid.width
    )
    samples = _split_samples(
        embedded_chunks.select("chunk_id", "conversation_id", "label", "embedding"),
        grid,
    )
    examples = out.table("splits").replace(reduce(DataFrame.union, samples), ["split"])
    trials = _train_trials(examples, grid, filterbank, out)
    summary = trial_summary(trials, _CONFIG_COLUMNS)
    tables, lines = run_concurrently(
        out.spark,
        lambda: out.replace_all(
            trials=trials,
            summary=_summarize_audio_by_size(examples).join(summary, "dataset_size"),
        ),
        lambda: render_markdown_lines(
            format_summary(summary, _CONFIG_COLUMNS), "equalized_data"
        ).take(len(grid.sizes)),
    )
    out.folder.write_text(
        "summary.md", "".join(f"{row.line}\n" for row in lines).lstrip()
    )
    return ExperimentResult(*tables)


def publish_trial_tables(summary: DataFrame, output: Location) -> DataFrame:
    """Write one Markdown table per experiment as ordered text files in a new folder; return the formatted rows."""
    formatted = checkpoint(format_summary(summary))
    render_markdown_lines(formatted, "experiment_id").write.text(
        Folder.at(summary.sparkSession, output).uri
    )
    return formatted


def _split_samples(chunks: DataFrame, grid: Grid) -> list[DataFrame]:
    """Sample and split each dataset size. The largest sample is drawn once; smaller ones are prefixes of it."""
    sample_sizes = {name: size for name, size in grid.sizes.items() if size is not None}

    def assign_splits(name: str, df: DataFrame) -> DataFrame:
        assigned = (
            Holdout(seed=grid.seed, equalize=grid.equalize).assign(df).filter("kept")
        )
        return assigned.selectExpr(
            f"{text(name)} AS dataset_size", *chunks.columns, "split"
        )

    def sample_and_split() -> DataFrame:
        sample = checkpoint(
            shuffle(chunks, "chunk_id", grid.seed, max(sample_sizes.values()))
        )
        jobs = (
            partial(assign_splits, name, sample.filter(f"draw_no < {size}"))
            for name, size in sample_sizes.items()
        )
        return reduce(DataFrame.union, run_concurrently(chunks.sparkSession, *jobs))

    full_dataset_jobs = [
        partial(assign_splits, name, chunks)
        for name in grid.sizes
        if name not in sample_sizes
    ]
    return run_concurrently(
        chunks.sparkSession,
        *full_dataset_jobs,
        *([sample_and_split] if sample_sizes else []),
    )


def _train_trials(
    examples: DataFrame, grid: Grid, filterbank: Filterbank | None, out: Output
) -> DataFrame:
    """Train all models in shared passes over the data. ``duration`` is each trial's share of the training time."""
    shards = Shards.pack(
        examples.withColumnRenamed("dataset_size", "dataset"),
        "chunk_id",
        grid.width,
        len(grid.sizes),
    )
    runs, records = [], []
    for size, iteration in product(grid.sizes, range(grid.n_trials)):
        name = TRIAL_NAME_FORMAT % (size, str(grid.equalize).lower(), iteration)
        runs.append(Run(out.folder / name, size, grid.seed + iteration, filterbank))
        config = {
            "dataset_size": size,
            "equalized_data": grid.equalize,
            "iteration": iteration,
            "model_name": name,
        }
        records.append(
            {
                **config,
                "n_train": shards.sizes[size, "train"],
                "n_valid": shards.sizes[size, "valid"],
            }
        )
    for record, result in zip(records, train_runs(shards, runs, grid.recipe)):
        record.update(result.history[-1], duration=result.seconds)
    return create_local_dataframe(out.spark, records, _TRIALS_SCHEMA)


def _summarize_audio_by_size(examples: DataFrame) -> DataFrame:
    columns = (
        f"max(IF(split = '{split}', {statistic}_seconds, NULL)) AS {statistic}_audio_per_person_{split}"
        for split in SPLITS
        for statistic in ("mean", "std")
    )
    per_split = audio_per_speaker(examples, "dataset_size")
    return summarize(per_split, ["dataset_size"], "sum(n_chunks) AS n_chunks", *columns)
