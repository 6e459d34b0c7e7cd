"""Shared CLI options and their conversion to DataFrames and settings."""

import argparse
import logging
from collections.abc import Iterable
from functools import reduce
from pkgutil import resolve_name

from pyspark.sql import DataFrame

from turnwise.jobs.clipping import MIN_CLIP_SECONDS
from turnwise.jobs.expansion import Expansion
from turnwise.jobs.preparation import CorpusSplit, Holdout
from turnwise.jobs.publishing import MIN_ACCURACY, ModelStore
from turnwise.jobs.training import Training
from turnwise.models.pretrained import GRAPH_FILE, PretrainedNetwork
from turnwise.models.scoring import Classifier
from turnwise.models.speaker_model import SpeakerModel
from turnwise.models.training import Recipe
from turnwise.operators.diarization import (
    SPECTRAL_SIMILARITY_THRESHOLD,
    SILENCE_DB,
    diarize,
    diarize_with,
)
from turnwise.operators.resampling import MODEL_RATE, to_readable
from turnwise.operators.trials import DATASET_SIZES, DEFAULT_N_TRIALS
from turnwise.settings import (
    CHUNK_LIMITS,
    CONFIDENCE_THRESHOLD,
    DEFAULT_SEED,
    EMBEDDING_WIDTH,
    SPLITS,
    ChunkLimits,
)
from turnwise.sources import files
from turnwise.sources.chunks import read_chunk_dataset
from turnwise.sources.clips import CLIP_ROOT, clips_under
from turnwise.sources.tables import read_as
from turnwise.storage.folders import Folder
from turnwise.storage.scratch import materialize

log = logging.getLogger(__name__)

OPTIONS = {
    "recordings": {
        "help": "a .parquet table of recordings, or a folder of audio files"
    },
    "decode": {
        "action": "store_true",
        "help": "first convert audio files that are no 8- or 16-bit WAV",
    },
    "turns": {"help": "diarized turns: a .parquet, .orc, .json or .csv file or folder"},
    "scores": {
        "help": "turn scores (mode diarize) or window scores (mode naive), in the same formats"
    },
    "annotations": {
        "help": "a .parquet table of saves, or a folder of JSON files named like their recordings"
    },
    "pairs": {
        "help": "a .csv file with the header annotation_file,audio_file that gives each document's recording"
    },
    "clips": {
        "nargs": "+",
        "help": "a .parquet table of clips, or conversation folders with a folder per speaker",
    },
    "clip-root": {
        "default": CLIP_ROOT,
        "help": "the folder above the conversations in a table of clips",
    },
    "chunks": {
        "nargs": "+",
        "help": ".parquet chunk datasets, or output folders of expand or embed commands",
    },
    "audio": {
        "nargs": "+",
        "help": "where the chunks' sound is: output folders of the expand commands, or of files",
    },
    "corpus": {
        "help": "a .parquet listing with embeddings, or the root folder of the audio files"
    },
    "dataset": {"help": "the output folder of a prepare command"},
    "model": {
        "help": "a saved model, a model store, an ONNX export, or a .parquet table of model classes"
    },
    "encoder": {
        "help": "the folder of an ONNX export that turns sound into embeddings"
    },
    "model-name": {
        "default": "meeting",
        "help": "which model to take from a table of model classes",
    },
    "source": {"help": "the folder in which the stream's Parquet files land"},
    "name": {"help": "a query of turnwise.plans, such as labeling.speaking_time"},
    "data": {"help": "the folder that holds the input tables"},
    "expansion": {"help": "the output folder of an expand command"},
    "index": {
        "help": "the output folder of split-turns or follow-turns with --in-table"
    },
    "where": {
        "default": "true",
        "help": "a SQL condition that chooses clips, such as 'recording_id = 7'",
    },
    "in-table": {
        "action": "store_true",
        "help": "keep the clips in their index table instead of writing files",
    },
    "diarizer": {
        "help": "module:function that sets up your own diarizer, once per task"
    },
    "similarity": {
        "type": float,
        "default": SPECTRAL_SIMILARITY_THRESHOLD,
        "help": "how alike the built-in diarizer wants one voice",
    },
    "silence-db": {
        "type": float,
        "default": SILENCE_DB,
        "help": "the level under which it hears a pause",
    },
    "min-accuracy": {
        "type": float,
        "default": MIN_ACCURACY,
        "help": "the least valid accuracy of a published model",
    },
    "output": {"help": "the folder for the results"},
    "overwrite": {
        "action": "store_true",
        "help": "replace existing output instead of failing",
    },
    "every": {"help": "keep running with this trigger interval, such as '1 minute'"},
    "mode": {
        "choices": ("diarize", "naive"),
        "default": "diarize",
        "help": "vote within turns, or score windows",
    },
    "split": {"choices": SPLITS, "default": "valid", "help": "the split to evaluate"},
    "rate": {"type": int, "default": MODEL_RATE, "help": "frames per second"},
    "min-seconds": {
        "type": float,
        "default": MIN_CLIP_SECONDS,
        "help": "the shortest turn that gets a clip",
    },
    "min-chunk-ms": {
        "type": int,
        "default": CHUNK_LIMITS.min_ms,
        "help": "the shortest chunk that is kept",
    },
    "max-chunk-ms": {
        "type": int,
        "default": CHUNK_LIMITS.max_ms,
        "help": "the length that chunks are cut to",
    },
    "threshold": {
        "type": float,
        "default": CONFIDENCE_THRESHOLD,
        "help": "the least probability that names a speaker",
    },
    "seed": {
        "type": int,
        "default": DEFAULT_SEED,
        "help": "the seed of draws and of training",
    },
    "split-seed": {
        "type": int,
        "default": Holdout.seed,
        "help": "the seed of the hold-out",
    },
    "held-out": {
        "type": float,
        "default": Holdout.held_out,
        "help": "the share of conversations to hold out",
    },
    "draws": {
        "type": int,
        "default": Holdout.draws,
        "help": "how many hold-outs to try",
    },
    "equalize": {
        "action": "store_true",
        "help": "give every speaker equally many chunks within a split",
    },
    "min-conversations": {
        "type": int,
        "default": 1,
        "help": "drop speakers with fewer conversations",
    },
    "cap": {"type": int, "help": "use only this many randomly drawn files"},
    "sizes": {
        "nargs": "+",
        "choices": DATASET_SIZES,
        "default": list(DATASET_SIZES),
        "help": "dataset sizes",
    },
    "trials": {
        "type": int,
        "default": DEFAULT_N_TRIALS,
        "help": "models to train per size",
    },
    "epochs": {
        "type": int,
        "default": Recipe.epochs,
        "help": "how often to validate and checkpoint",
    },
    "steps-per-epoch": {
        "type": int,
        "default": Recipe.steps_per_epoch,
        "help": "passes over the train split in each",
    },
    "batch-size": {
        "type": int,
        "default": Recipe.batch_size,
        "help": "examples that a task works on at a time",
    },
    "learning-rate": {
        "type": float,
        "default": Recipe.learning_rate,
        "help": "a factor for the step lengths",
    },
    "width": {"type": int, "default": EMBEDDING_WIDTH, "help": "values per embedding"},
    "base": {"help": "a saved model to start from instead of random weights"},
    "transformer": {
        "help": "a .parquet table with the matrices of an audio transformer to start from"
    },
    "afresh": {"action": "store_true", "help": "ignore existing checkpoints"},
}

CHUNK_LIMIT_OPTIONS = ("min-chunk-ms", "max-chunk-ms")
HOLDOUT_OPTIONS = ("held-out", "draws", "split-seed", "equalize")
CORPUS_OPTIONS = ("min-conversations", "cap")
DIARIZER_OPTIONS = ("diarizer", "similarity", "silence-db")
HYPERPARAMETER_OPTIONS = ("epochs", "steps-per-epoch", "batch-size", "learning-rate")
TRAINING_OPTIONS = (
    "seed",
    *HYPERPARAMETER_OPTIONS,
    "width",
    "base",
    "model-name",
    "transformer",
    "afresh",
)


class Arguments(argparse.Namespace):
    """Parsed options and the ``spark`` session. Paths ending in .parquet are read as tables, others as folders."""

    # Defaults for commands that do not define these options.
    decode = False
    encoder = None
    pairs = None

    def limits(self) -> ChunkLimits:
        return ChunkLimits(self.min_chunk_ms, self.max_chunk_ms)

    def holdout(self) -> Holdout:
        return Holdout(self.held_out, self.draws, self.split_seed, self.equalize)

    def corpus_split(self) -> CorpusSplit:
        return CorpusSplit(self.min_conversations, self.cap, self.seed)

    def training(self) -> Training:
        hyperparams = Recipe(
            self.epochs,
            self.learning_rate,
            self.batch_size,
            steps_per_epoch=self.steps_per_epoch,
        )
        if self.base and self.transformer:
            raise ValueError("Start from --base or from --transformer, not from both")
        base_model = self.base and self.read_model(self.base)
        if self.transformer:
            base_model = SpeakerModel.from_transformer(
                read_as(self.spark, self.transformer, "audio_model")
            )
        return Training(
            hyperparams, self.seed, base_model, self.width, resume=not self.afresh
        )

    def find_turns(self, recordings: DataFrame) -> DataFrame:
        if self.diarizer:
            return diarize_with(recordings, resolve_name(self.diarizer))
        return diarize(
            recordings, silence_db=self.silence_db, similarity=self.similarity
        )

    def decoded(self, audio: DataFrame) -> DataFrame:
        """If --decode is set, decode the audio and materialize it for reuse by downstream steps."""
        if not self.decode:
            return audio
        decoded_audio = materialize(to_readable(audio), "decoded")
        if n_skipped := decoded_audio.filter("problem = 'decoder_missing'").count():
            log.warning(
                "%d files are left out because the executors lack the soundfile package",
                n_skipped,
            )
        return decoded_audio

    def read_log(self, path: str | None, schema_name: str) -> DataFrame | None:
        if path is None:
            return None
        suffix = path.rstrip("/").rpartition(".")[2]
        return read_as(
            self.spark,
            path,
            schema_name,
            suffix if suffix in ("orc", "json", "csv") else "parquet",
        )

    def read_audio_files(self, pattern: str) -> DataFrame:
        if _is_table(self.recordings):
            return read_as(self.spark, self.recordings, "recordings")
        return files.read_recordings(self.spark, self.recordings, pattern)

    def read_recordings(self) -> DataFrame | None:
        if self.recordings is None:
            return None
        return self.decoded(
            self.read_audio_files("*" if self.decode or self.pairs else "*.wav")
        )

    def read_annotations(self, recordings: DataFrame) -> DataFrame:
        if _is_table(self.annotations):
            return read_as(self.spark, self.annotations, "annotation_files")
        audio_root = None if _is_table(self.recordings) else self.recordings
        pairs = self.pairs and files.read_pairs(
            self.spark, self.pairs, self.annotations, audio_root
        )
        return files.read_annotation_files(
            self.spark, self.annotations, recordings, pairs
        )

    def read_clips(self) -> DataFrame:
        if all(map(_is_table, self.clips)):
            tables = (read_as(self.spark, path, "labeled_clips") for path in self.clips)
            return self.decoded(clips_under(_union_all(tables), self.clip_root))
        return self.decoded(files.read_clip_folders(self.spark, self.clips))

    def read_chunks(self) -> DataFrame:
        return _union_all(
            (
                read_chunk_dataset(self.spark, path)
                if _is_table(path)
                else Expansion.at(self.spark, path).dataset()
            )
            for path in self.chunks
        )

    def read_audio(self, chunks: DataFrame) -> DataFrame | None:
        if self.audio is None:
            return None
        stores = {path: Expansion.at(self.spark, path) for path in self.audio}
        audio_dfs = (
            (
                store.audio()
                if store.table("audio").exists()
                else files.read_chunk_audio(chunks, path)
            )
            for path, store in stores.items()
        )
        return self.decoded(_union_all(audio_dfs))

    def read_corpus(self) -> DataFrame:
        if _is_table(self.corpus):
            return read_as(self.spark, self.corpus, "corpus_files")
        return files.read_corpus(self.spark, self.corpus)

    def read_encoder(self) -> PretrainedNetwork:
        return PretrainedNetwork.load(self.spark, self.encoder)

    def read_classifier(self) -> Classifier:
        if self.encoder:
            return self.read_encoder().classifier(self.read_model(self.model))
        if (
            not _is_table(self.model)
            and (Folder.at(self.spark, self.model) / GRAPH_FILE).is_file()
        ):
            return PretrainedNetwork.load(self.spark, self.model).classifier()
        return self.read_model(self.model)

    def read_model(self, path: str) -> SpeakerModel:
        if _is_table(path):
            return SpeakerModel.from_table(
                read_as(self.spark, path, "model_classes"), self.model_name
            )
        store = ModelStore.at(self.spark, path)
        return (
            store.serving_model()
            if store.table("chunks").exists()
            else SpeakerModel.load(store.folder)
        )


def _is_table(path: str) -> bool:
    return path.rstrip("/").endswith(".parquet")


def _union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)
