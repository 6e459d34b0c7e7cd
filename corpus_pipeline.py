"""Tokenize raw documents after quality filtering, near-deduplication, decontamination and secret redaction.

Each stage takes (spark, docs, sf_dir), where ``sf_dir`` is the data directory with the labels and the benchmark. It
processes all input documents and preserves all their columns. Empty input produces empty output.

    spark-submit --conf spark.checkpoint.dir=SHARED_FOLDER corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from turnwise.llm.bpe import Tokenizer, with_token_ids
from turnwise.llm.decontamination import drop_contaminated
from turnwise.llm.near_dedup import drop_near_duplicates
from turnwise.llm.quality import drop_low_quality, score_quality
from turnwise.llm.secret_scan import redact_secrets, train_tagger
from turnwise.llm.tables import read_corpus_table, training_labels
from turnwise.session import build_session
from turnwise.storage.scratch import materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train the quality classifier on the documents and drop low-quality rows, including null and blank texts."""
    model, _ = score_quality(
        docs, training_labels(spark, sf_dir, "quality").filter("quality = 1")
    )
    return drop_low_quality(docs, model)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest ID in each cluster of exact or near duplicates. Rows with a null ID are kept."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that contain a benchmark passage. Rows with null or empty text are kept."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with placeholders and update n_chars. All rows are kept; those without secrets are unchanged."""
    return redact_secrets(docs, train_tagger(docs))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add token_ids, n_tokens and a flag for whether the IDs decode back to the text. Null text yields no tokens."""
    return with_token_ids(docs, Tokenizer.load(spark))


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("secrets", mask_secrets),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output to the shared directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "data",
        help="folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="new folder for the encoded documents")
    args = parser.parse_args()
    run(build_session(), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
