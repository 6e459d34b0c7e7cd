"""CLI subcommands. Each function's name is the command name, and its docstring is the help text."""

from collections.abc import Callable, Sequence
from functools import partial
from importlib import import_module
from typing import Any, NamedTuple

from turnwise.cli.options import (
    CORPUS_OPTIONS,
    DIARIZER_OPTIONS,
    HOLDOUT_OPTIONS,
    CHUNK_LIMIT_OPTIONS,
    TRAINING_OPTIONS,
    Arguments,
)
from turnwise.jobs import (
    clipping,
    evaluation,
    expansion,
    experiments,
    labeling,
    preparation,
    publishing,
    training,
)
from turnwise.models.training import Recipe
from turnwise.operators.trials import DATASET_SIZES
from turnwise.settings import EXPERIMENT_SEED
from turnwise.sources.clips import clips_under
from turnwise.sources.tables import stream_as
from turnwise.storage.tables import StoredTable
from turnwise.streaming import annotations, clips, monitoring, votes, windows

Handler = Callable[[Arguments], None]


class Command(NamedTuple):
    run: Handler
    required: Sequence[str]
    optional: Sequence[str]
    defaults: dict[str, Any]


COMMANDS: dict[str, Command] = {}


def command(
    required: Sequence[str], optional: Sequence[str] = (), **defaults: Any
) -> Callable[[Handler], Handler]:
    """Register a subcommand with its options. All subcommands require ``--output``."""

    def register(handler: Handler) -> Handler:
        COMMANDS[handler.__name__.replace("_", "-")] = Command(
            handler, [*required, "output"], optional, defaults
        )
        return handler

    return register


@command(["recordings"], ["rate"])
def resample(args: Arguments) -> None:
    """Resample recordings in any decodable format to one sample rate and store them as 16-bit mono WAV pages."""
    clipping.store_standardized(args.read_audio_files("*"), args.output, args.rate)


@command(
    ["recordings"], ["decode", "turns", "min-seconds", "in-table", *DIARIZER_OPTIONS]
)
def split_turns(args: Arguments) -> None:
    """Split recordings into one WAV clip per turn for manual labeling. Diarize first if --turns is omitted."""
    recordings = args.read_recordings()
    turns = args.read_log(args.turns, "diarized_turns")
    as_files = not args.in_table
    if turns is None:
        clipping.diarize_and_split(
            recordings, args.output, args.min_seconds, as_files, args.find_turns
        )
    else:
        clipping.split_into_turn_clips(
            recordings, turns, args.output, args.min_seconds, as_files
        )
    if as_files:
        print(
            "The clips are in",
            clipping.TurnClips.at(args.spark, args.output).current_folder().uri,
        )


@command(["index"], ["where", "overwrite"])
def export_clips(args: Arguments) -> None:
    """Export turn clips from a table to WAV files for manual labeling."""
    selected_clips = (
        clipping.TurnClips.at(args.spark, args.index).index().filter(args.where)
    )
    clipping.export_clips(selected_clips, args.output, args.overwrite)


@command(
    ["annotations", "recordings"],
    ["pairs", "decode", "overwrite", *CHUNK_LIMIT_OPTIONS],
)
def expand_annotations(args: Arguments) -> None:
    """Split annotated recordings into labeled chunks."""
    recordings = args.read_recordings()
    revisions = args.read_annotations(recordings)
    expansion.expand_documents(
        revisions, recordings, args.output, args.overwrite, args.limits()
    )


@command(["clips"], ["clip-root", "decode", "overwrite", *CHUNK_LIMIT_OPTIONS])
def expand_clips(args: Arguments) -> None:
    """Split manually labeled clips into labeled chunks."""
    expansion.expand_clips(
        args.read_clips(), args.output, args.overwrite, args.limits()
    )


@command(["expansion"], ["overwrite"])
def export_chunks(args: Arguments) -> None:
    """Export the chunks produced by an expand command as individual WAV files."""
    expansion.Expansion.at(args.spark, args.expansion).export_files(
        args.output, args.overwrite
    )


@command(["annotations"], CHUNK_LIMIT_OPTIONS)
def update_annotations(args: Arguments) -> None:
    """Upsert a table of annotation revisions into a chunk table and show chunk counts by outcome."""
    table = expansion.AnnotationChunkTable(
        StoredTable(args.spark, args.output), args.limits()
    )
    table.apply(args.read_log(args.annotations, "annotation_files")).groupBy(
        "outcome"
    ).count().show()


@command(["chunks", "audio", "encoder"])
def embed_chunks(args: Arguments) -> None:
    """Compute chunk embeddings with a pretrained voice encoder, for training a classification head."""
    chunks = args.read_chunks()
    expansion.write_embedded_dataset(
        chunks, args.read_encoder().embed(args.read_audio(chunks)), args.output
    )


@command(["chunks"], HOLDOUT_OPTIONS)
def prepare_holdout(args: Arguments) -> None:
    """Split chunks by conversation, with every speaker in train, test and valid."""
    preparation.prepare_holdout(
        args.read_chunks(), args.output, args.holdout()
    ).dataset.counts().show()


@command(["corpus"], [*CORPUS_OPTIONS, "seed"])
def prepare_corpus(args: Arguments) -> None:
    """Split a corpus 80/10/10 by file."""
    preparation.prepare_corpus(args.read_corpus(), args.output, args.corpus_split())


@command(["dataset"], ["audio", "decode", *TRAINING_OPTIONS])
def train(args: Arguments) -> None:
    """Train on a prepared dataset, using its embeddings or the audio given by --audio."""
    dataset = preparation.PreparedDataset.at(args.spark, args.dataset)
    training.train(
        dataset, args.output, args.training(), args.read_audio(dataset.examples())
    )


@command(["clips"], ["clip-root", "decode", *HOLDOUT_OPTIONS, *TRAINING_OPTIONS])
def train_clips(args: Arguments) -> None:
    """Build chunks and holdout splits from clip folders, then train and validate a model."""
    training.train_from_clips(
        args.read_clips(), args.output, args.training(), args.holdout()
    )


@command(["clips"], ["clip-root", "min-accuracy", *HOLDOUT_OPTIONS, *TRAINING_OPTIONS])
def retrain(args: Arguments) -> None:
    """Add clips in any WAV encoding to the model store in --output, retrain, and publish if --min-accuracy is met."""
    new_clips = args.read_clips()
    training_config = args.training()
    version = publishing.retrain_and_publish(
        new_clips, args.output, args.min_accuracy, training_config, args.holdout()
    )
    status = "published" if version.published else "not published"
    print(
        f"Version {version.number} has a valid accuracy of {version.accuracy} and is {status}"
    )


@command(["corpus"], [*CORPUS_OPTIONS, *TRAINING_OPTIONS])
def train_corpus(args: Arguments) -> None:
    """Split a corpus and train on it."""
    training.train_corpus(
        args.read_corpus(), args.output, args.training(), args.corpus_split()
    )


@command(["corpus"], [*CORPUS_OPTIONS, *TRAINING_OPTIONS])
def train_evaluate_corpus(args: Arguments) -> None:
    """Split a corpus, train on it, and evaluate on its test split."""
    training.train_and_test_corpus(
        args.read_corpus(), args.output, args.training(), args.corpus_split()
    )


@command(["corpus", "model"], ["model-name", "split", *CORPUS_OPTIONS, "seed"])
def evaluate_corpus(args: Arguments) -> None:
    """Rebuild a corpus's splits from the seed, and evaluate a saved model on one of them."""
    model = args.read_classifier()
    _, metrics = evaluation.evaluate_corpus(
        args.read_corpus(), model, args.output, args.split, args.corpus_split()
    )
    metrics.show()


@command(["dataset", "model"], ["model-name", "split", "audio", "decode"])
def evaluate(args: Arguments) -> None:
    """Evaluate a saved model on one split of a prepared dataset."""
    dataset = preparation.PreparedDataset.at(args.spark, args.dataset)
    examples = dataset.examples(
        args.split, args.read_audio(dataset.examples(args.split))
    )
    evaluation.evaluate(examples, args.read_classifier(), args.output).show()


@command(["chunks", "model"], ["model-name"])
def evaluate_chunks(args: Arguments) -> None:
    """Evaluate a saved model on all embeddings of a chunk dataset."""
    evaluation.evaluate(args.read_chunks(), args.read_classifier(), args.output).show()


@command(
    ["chunks"],
    ["audio", "sizes", "trials", "seed", "equalize", "epochs", "width"],
    seed=EXPERIMENT_SEED,
)
def experiment(args: Arguments) -> None:
    """Train and evaluate several models per dataset size and summarize the results."""
    chunks = args.read_chunks()
    sizes = {name: DATASET_SIZES[name] for name in args.sizes}
    grid = experiments.Grid(
        sizes, args.trials, args.seed, args.equalize, Recipe(args.epochs), args.width
    )
    experiments.run_experiment(chunks, args.output, grid, args.read_audio(chunks))


@command(
    ["scores"],
    ["mode", "turns", "recordings", "decode", "threshold", *CHUNK_LIMIT_OPTIONS],
)
def label_scores(args: Arguments) -> None:
    """Label speaker segments from logged scores. Use --turns in diarize mode and --recordings in naive mode."""
    scores = args.read_log(
        args.scores, "turn_scores" if args.mode == "diarize" else "window_scores"
    )
    turns = args.read_log(args.turns, "diarized_turns")
    recordings = args.read_recordings()
    labeling.label_from_scores(
        scores, args.output, args.mode, turns, recordings, args.limits(), args.threshold
    )


@command(
    ["recordings", "model"],
    [
        "encoder",
        "decode",
        "mode",
        "turns",
        "threshold",
        *CHUNK_LIMIT_OPTIONS,
        *DIARIZER_OPTIONS,
    ],
)
def label_audio(args: Arguments) -> None:
    """Label speaker segments with a saved audio model. In diarize mode, detect turns if --turns is omitted."""
    recordings = args.read_recordings()
    turns = args.read_log(args.turns, "diarized_turns")
    model = args.read_classifier()
    limits = args.limits()
    labeling.label_from_audio(
        recordings,
        model,
        args.output,
        args.mode,
        turns,
        limits,
        args.threshold,
        args.find_turns,
    )


@command(["source", "recordings"], ["min-seconds", "in-table", "every"])
def follow_turns(args: Arguments) -> None:
    """Extract clips as diarized turns arrive."""
    turns = stream_as(args.spark, args.source, "diarized_turns")
    as_files = not args.in_table
    clips.follow_turns(
        turns, args.read_recordings, args.output, args.min_seconds, args.every, as_files
    ).awaitTermination()


@command(["source"], ["clip-root", *CHUNK_LIMIT_OPTIONS, "every"])
def follow_clips(args: Arguments) -> None:
    """Update a chunk table as labeled clips arrive."""
    clip_stream = clips_under(
        stream_as(args.spark, args.source, "labeled_clips"), args.clip_root
    )
    clips.follow_clips(
        clip_stream, args.output, args.limits(), args.every
    ).awaitTermination()


@command(["source"], ["every"])
def follow_saves(args: Arguments) -> None:
    """Update the current monologues as annotation revisions arrive."""
    revisions = stream_as(args.spark, args.source, "annotation_files")
    annotations.follow_saves(revisions, args.output, args.every).awaitTermination()


@command(["source", "turns"], ["threshold", *CHUNK_LIMIT_OPTIONS, "every"])
def follow_turn_scores(args: Arguments) -> None:
    """Update each turn's speaker label as chunk scores arrive."""
    scores = stream_as(args.spark, args.source, "turn_scores")
    read_turns = partial(args.read_log, args.turns, "diarized_turns")
    votes.follow_turn_scores(
        scores, read_turns, args.output, args.limits(), args.threshold, args.every
    ).awaitTermination()


@command(["source"], ["threshold", "max-chunk-ms", "every"])
def follow_window_scores(args: Arguments) -> None:
    """Update segments as window predictions arrive or are revised."""
    scores = stream_as(args.spark, args.source, "window_scores")
    windows.follow_window_scores(
        scores, args.output, args.max_chunk_ms, args.threshold, args.every
    ).awaitTermination()


@command(["source", "model"], ["model-name", "every"])
def follow_logits(args: Arguments) -> None:
    """Monitor the validation accuracy and loss of training runs as their logits are logged."""
    logits = stream_as(args.spark, args.source, "eval_logits")
    monitoring.follow_logits(
        logits, args.read_classifier().labels, args.output, args.every
    ).awaitTermination()


@command(["source"], ["threshold", "every"])
def follow_confidence(args: Arguments) -> None:
    """Monitor the deployed model's daily rate of confident predictions."""
    scores = stream_as(args.spark, args.source, "window_scores")
    monitoring.follow_confidence(
        scores, args.output, args.threshold, args.every
    ).awaitTermination()


@command(["name", "data"])
def query(args: Arguments) -> None:
    """Run a predefined query and write its result."""
    module_name, _, query_name = args.name.partition(".")
    build_query = getattr(import_module(f"turnwise.plans.{module_name}"), query_name)
    StoredTable(args.spark, args.output).replace(build_query(args.spark, args.data))
