"""Schemas and readers for the corpus tables, and the train/holdout split for labels."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from turnwise.sources.tables import table_path
from turnwise.storage.folders import Folder

SCHEMAS = {
    "documents": "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT",
    "labels": "doc_id BIGINT, quality INT, toxic INT",
    "benchmark": "item_id BIGINT, text STRING",
    "embeddings": "vec_id BIGINT, embedding ARRAY<DOUBLE>, label BIGINT",
    "pages": "page_id BIGINT, url STRING, html STRING",
}

# Label -> (number of folds, holdout fold index).
_HOLDOUT_FOLDS = {"quality": (3, 1), "toxic": (5, 0)}

_SMALL_FILE_BYTES = 256 << 20


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table defined in ``SCHEMAS`` from ``data_dir``. Float and integer types are widened on read."""
    path = table_path(data_dir, name)
    parallelism = spark.sparkContext.defaultParallelism
    df = spark.read.schema(SCHEMAS[name]).parquet(path)
    # Text processing is expensive. Without a repartition, a single small file would be processed on one core.
    if (
        name == "documents"
        and (file := Folder.at(spark, path)).is_file()
        and file.size() < _SMALL_FILE_BYTES
    ):
        return df.repartition(parallelism, "doc_id")
    return df


def is_held_out(label: str) -> Column:
    """Return whether a document is in the label's holdout fold, assigned deterministically by CRC-32 of doc_id."""
    n_folds, holdout_fold = _HOLDOUT_FOLDS[label]
    return crc32(col("doc_id").cast("string")) % n_folds == holdout_fold


def training_labels(spark: SparkSession, data_dir: str, label: str) -> DataFrame:
    """Return doc_id and ``label`` for documents with a non-null label outside the holdout fold."""
    labels = read_corpus_table(spark, data_dir, "labels")
    return labels.filter(col(label).isNotNull() & ~is_held_out(label)).select(
        "doc_id", label
    )
