"""Queries that load, sample, balance and split chunk datasets and corpora."""

from pyspark.sql import DataFrame, SparkSession

from turnwise.jobs.preparation import (
    CorpusSplit,
    Holdout,
    prepare_corpus,
    prepare_holdout,
)
from turnwise.operators.labels import (
    summarize_label_coverage,
    filter_recurring_speakers,
    label_dictionary,
)
from turnwise.operators.sampling import equalize, nested_samples, shuffle
from turnwise.operators.splits import (
    audio_per_speaker,
    split_by_conversation,
    split_counts,
)
from turnwise.operators.trials import DATASET_SIZES
from turnwise.settings import DEFAULT_SEED, EXPERIMENT_SEED, HOLDOUT_SEED
from turnwise.sources.chunks import DATASET_COLUMNS, read_chunk_dataset, resolve_audio
from turnwise.sources.corpus import corpus_clips
from turnwise.sources.tables import read_table, table_path
from turnwise.storage.scratch import scratch_folder
from turnwise.storage.tables import StoredTable

# Base directory for the relative audio paths in ``chunk_dataset``.
AUDIO_ROOT = "/data/example"

# Caps the corpus size for a quick trial run.
CAPPED_CORPUS_SPLIT = CorpusSplit(min_conversations=2, cap=300)

_SPLIT_CHUNK_COLUMNS = ("chunk_id", "conversation_id", "label", "label_id", "split")
_SPLIT_CLIP_COLUMNS = ("path", "label", "conversation_id", "label_id", "split")


def load_chunk_dataset(
    spark: SparkSession, data_dir: str, audio_root: str = AUDIO_ROOT
) -> DataFrame:
    """Load the chunks that have audio, resolving relative paths against ``audio_root``."""
    chunks = read_chunk_dataset(spark, table_path(data_dir, "chunk_dataset"))
    return resolve_audio(chunks, audio_root).selectExpr("chunk_id", *DATASET_COLUMNS)


def label_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize labeled audio per speaker and flag speakers with too few conversations for a holdout split."""
    return summarize_label_coverage(read_table(spark, data_dir, "chunk_dataset"))


def encode_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the label dictionary and return every chunk with its speaker's class id."""
    chunks = read_table(spark, data_dir, "chunk_dataset")
    label_lookup = label_dictionary(chunks)
    StoredTable(spark, scratch_folder(spark, "label-dictionary")).replace(
        label_lookup.table
    )
    return label_lookup.attach(chunks, "chunk_id", "left").selectExpr(
        "chunk_id", "label", "label_id"
    )


def sample_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return nested random samples of exactly 15 and 30 minutes' worth of chunks."""
    sizes = {name: size for name, size in DATASET_SIZES.items() if size}
    samples = nested_samples(
        read_table(spark, data_dir, "chunk_dataset"), "chunk_id", EXPERIMENT_SEED, sizes
    )
    return samples.selectExpr(
        "dataset_size", "draw_no", "chunk_id", "conversation_id", "label"
    )


def equalize_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly undersample each speaker's chunks to the size of the smallest class."""
    sampled = equalize(
        read_table(spark, data_dir, "chunk_dataset"), "chunk_id", HOLDOUT_SEED
    )
    return sampled.selectExpr("label", "draw_no", "chunk_id", "conversation_id")


def prepare_holdout_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write train, test and validation splits with disjoint conversations and every speaker in each split."""
    chunks = read_chunk_dataset(spark, table_path(data_dir, "chunk_dataset"))
    return (
        prepare_holdout(chunks, scratch_folder(spark, "splits"))
        .dataset.examples()
        .selectExpr(*_SPLIT_CHUNK_COLUMNS)
    )


def prepare_equalized_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write class-balanced holdout splits and return the candidate chunks with a ``kept`` flag."""
    chunks = read_chunk_dataset(spark, table_path(data_dir, "chunk_dataset"))
    preparation = prepare_holdout(
        chunks, scratch_folder(spark, "splits"), Holdout(equalize=True)
    )
    return preparation.considered.selectExpr(*_SPLIT_CHUNK_COLUMNS, "kept")


def split_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the chunks per speaker in each holdout split."""
    return split_counts(
        split_by_conversation(read_table(spark, data_dir, "chunk_dataset"))
    )


def audio_per_person(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the audio duration per speaker, and its spread, in each holdout split."""
    return audio_per_speaker(
        split_by_conversation(read_table(spark, data_dir, "chunk_dataset"))
    ).drop("n_chunks")


def filter_speakers_by_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the corpus files of speakers who appear in at least two conversations."""
    filtered_clips = filter_recurring_speakers(
        corpus_clips(read_table(spark, data_dir, "corpus_files")), "path", 2
    )
    return filtered_clips.selectExpr(
        "path", "label", "conversation_id", "n_conversations", "duration"
    )


def shuffle_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number all corpus clips in a seeded, reproducible random order."""
    shuffled = shuffle(
        corpus_clips(read_table(spark, data_dir, "corpus_files")), "path", DEFAULT_SEED
    )
    return shuffled.selectExpr("path", "label", "conversation_id", "draw_no AS row_no")


def prepare_corpus_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the corpus 80/10/10 by file and write the splits."""
    preparation = prepare_corpus(
        read_table(spark, data_dir, "corpus_files"), scratch_folder(spark, "splits")
    )
    return preparation.dataset.examples().selectExpr(*_SPLIT_CLIP_COLUMNS)


def prepare_capped_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a small random corpus sample for a quick trial and return each sampled clip's split assignment."""
    files = read_table(spark, data_dir, "corpus_files")
    preparation = prepare_corpus(
        files, scratch_folder(spark, "splits"), CAPPED_CORPUS_SPLIT
    )
    return preparation.considered.selectExpr("draw_no", *_SPLIT_CLIP_COLUMNS)


RESOLVED_CHUNKS_SQL = f"""
SELECT chunk_id, conversation_id, label, if(path LIKE '/%', path, '{AUDIO_ROOT}/' || path) AS audio, duration
FROM (SELECT *, coalesce(audio, audio_ref.path) AS path FROM chunk_dataset) WHERE path IS NOT NULL
"""

LABEL_COVERAGE_SQL = """
SELECT label, count(*) AS n_chunks, count(DISTINCT conversation_id) AS n_conversations,
       coalesce(sum(duration) FILTER (isfinite(duration)), 0) AS seconds, n_conversations >= 3 AS can_hold_out
FROM chunk_dataset WHERE label IS NOT NULL GROUP BY label
"""

ENCODED_LABELS_SQL = """
SELECT chunk_id, label, if(label IS NULL, NULL, dense_rank() OVER (ORDER BY label NULLS LAST) - 1)::INT AS label_id
FROM chunk_dataset
"""

RECURRING_SPEAKERS_SQL = """
SELECT path, pieces[1] AS label, pieces[2] AS conversation_id,
       count(DISTINCT pieces[2]) OVER (PARTITION BY pieces[1]) AS n_conversations, 1::DOUBLE AS duration
FROM (SELECT path, string_split(string_split(path, '/')[-1], '_') AS pieces FROM corpus_files)
WHERE len(pieces) > 1 AND (path LIKE '%.wav' OR path LIKE '%.flac') QUALIFY n_conversations >= 2
"""
