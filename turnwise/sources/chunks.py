"""Stored chunk datasets: one row per labeled audio chunk."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from turnwise.functions.literals import text
from turnwise.functions.numbers import is_valid_vector
from turnwise.operators.frames import explode_range, require_columns
from turnwise.settings import EMBEDDING_WIDTH
from turnwise.sources.tables import read_as

DATASET_COLUMNS = ("conversation_id", "label", "audio", "duration")


def read_chunk_dataset(spark: SparkSession, path: str) -> DataFrame:
    """Read a chunk dataset, filling null ``audio`` paths from ``audio_ref``.

    An explicit schema would fill missing columns with nulls, so the stored schema is validated first. If it has
    no ``chunk_id``, one is generated from a hash of the row plus a sequence number to distinguish duplicates.
    """
    raw_chunks = spark.read.parquet(path)
    require_columns(raw_chunks, DATASET_COLUMNS, f"The chunk dataset {path}")
    chunks = read_as(spark, path, "chunk_dataset")
    chunks = chunks.withColumn("audio", expr("coalesce(audio, audio_ref.path)")).drop(
        "audio_ref"
    )
    if "chunk_id" in raw_chunks.columns:
        return chunks
    value_cols = [*DATASET_COLUMNS, "embedding"]
    numbered_chunks = explode_range(
        chunks.groupBy(*value_cols).count(), "1", "count", "copy"
    )
    return numbered_chunks.selectExpr(
        f"concat(md5(to_json(struct({', '.join(value_cols)}))), '#', copy) AS chunk_id",
        *value_cols,
    )


def resolve_audio(chunks: DataFrame, audio_root: str) -> DataFrame:
    """Drop chunks without audio and resolve relative paths against ``audio_root``."""
    prefix = text(audio_root.rstrip("/") + "/")
    resolved_path = expr(f"IF(startswith(audio, '/'), audio, concat({prefix}, audio))")
    return chunks.filter("audio IS NOT NULL").withColumn("audio", resolved_path)


def filter_embedded_chunks(
    chunks: DataFrame, *non_null_cols: str, width: int = EMBEDDING_WIDTH
) -> DataFrame:
    """Keep chunks with a valid embedding and no nulls in ``non_null_cols``."""
    conditions = [
        is_valid_vector("embedding", width),
        *(f"{name} IS NOT NULL" for name in non_null_cols),
    ]
    return chunks.filter(" AND ".join(conditions))
