"""Batch and streaming readers for the input tables. Schemas are always explicit, never inferred."""

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "recordings": "recording_id BIGINT, path STRING, modified_at TIMESTAMP, content BINARY",
    "diarized_turns": (
        "turn_id BIGINT, recording_id BIGINT, start_s DOUBLE, end_s DOUBLE, track STRING, speaker STRING,"
        " emitted_at TIMESTAMP"
    ),
    "turn_scores": (
        "recording_id BIGINT, turn_id BIGINT, chunk_no INT, label STRING, score DOUBLE, scored_at TIMESTAMP"
    ),
    "window_scores": "recording_id BIGINT, window_no BIGINT, label STRING, score DOUBLE, scored_at TIMESTAMP",
    "annotation_files": "annotation_file STRING, audio_file STRING, saved_at TIMESTAMP, body STRING",
    "labeled_clips": "path STRING, modified_at TIMESTAMP, content BINARY",
    "chunk_dataset": (
        "chunk_id BIGINT, conversation_id STRING, label STRING, audio STRING,"
        " audio_ref STRUCT<path: STRING, bytes: BINARY>, duration DOUBLE, embedding ARRAY<FLOAT>"
    ),
    "corpus_files": "path STRING, size_bytes BIGINT, modified_at TIMESTAMP, embedding ARRAY<FLOAT>",
    "model_classes": "model_name STRING, class_no INT, label STRING, weights ARRAY<FLOAT>, bias FLOAT",
    "eval_logits": (
        "prediction_id BIGINT, run_id BIGINT, epoch INT, true_label STRING, logits ARRAY<FLOAT>,"
        " logged_at TIMESTAMP"
    ),
    "run_folders": "path STRING, run_id BIGINT, modified_at TIMESTAMP",
    "trial_scores": (
        "trial_id BIGINT, experiment_id BIGINT, dataset_size STRING, equalized_data BOOLEAN, iteration INT,"
        " accuracy DOUBLE, weighted_precision DOUBLE, weighted_recall DOUBLE, duration DOUBLE,"
        " finished_at TIMESTAMP"
    ),
    "imported_audio": "recording_id BIGINT, path STRING, modified_at TIMESTAMP, content BINARY",
    "audio_model": "tensor STRING, n_rows INT, n_columns INT, weights ARRAY<FLOAT>",
}

# Per-core input limit for a micro-batch, so that a backlog is processed in bounded batches.
_BATCH_BYTES_PER_CORE = 256 << 20


def table_path(data_dir: str, name: str) -> str:
    """Return a table's path under ``data_dir``, which may be a single Parquet file or a directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table defined in ``SCHEMAS`` from ``data_dir``."""
    return read_as(spark, table_path(data_dir, name), name)


def read_as(
    spark: SparkSession, path: str, name: str, file_format: str = "parquet"
) -> DataFrame:
    """Read Parquet, ORC, JSON Lines or CSV (with a header) using the named table's schema."""
    reader = spark.read.schema(SCHEMAS[name]).format(file_format)
    if file_format == "csv":
        reader = reader.options(header=True, enforceSchema=False)
    return reader.load(path)


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table defined in ``SCHEMAS`` as a stream of incoming Parquet files."""
    return stream_as(spark, table_path(data_dir, name), name)


def stream_as(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Stream a Parquet file or a directory of incoming Parquet files using the named table's schema."""
    parent, separator, basename = path.rstrip("/").rpartition("/")
    batch_bytes = _BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxBytesPerTrigger", batch_bytes
    )
    # The streaming file source accepts a single file only if its path is a glob pattern.
    return reader.parquet(f"{parent}{separator}{{{basename}}}")
