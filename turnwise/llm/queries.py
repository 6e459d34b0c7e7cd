"""Predefined queries that run each operator with its default settings on a full table in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, regexp_extract, sha2

from turnwise.llm import warc
from turnwise.llm.bpe import Tokenizer
from turnwise.llm.decontamination import contamination_report
from turnwise.llm.embedding_dedup import link_near_vectors
from turnwise.llm.near_dedup import near_duplicate_clusters
from turnwise.llm.quality import score_quality
from turnwise.llm.secret_scan import PATTERNS, TAGGED, train_tagger
from turnwise.llm.tables import is_held_out, read_corpus_table, training_labels
from turnwise.llm.token_counts import length_histogram, length_report
from turnwise.llm.toxicity import fit_toxicity
from turnwise.storage.scratch import scratch_folder


def scan_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret counts by kind, a digest of its full pattern match spans, and all spans."""

    def format_spans(spans_expr: str) -> Column:
        return expr(
            f"array_join(transform({spans_expr}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"
        )

    def count_spans(kind: str) -> Column:
        return expr(f"bigint(size(filter(spans, s -> s.kind = '{kind}'))) AS n_{kind}")

    docs = read_corpus_table(spark, data_dir, "documents")
    spans = train_tagger(docs).spans(col("text"), whole_matches=True)
    return docs.select("doc_id", spans.alias("spans")).select(
        "doc_id",
        *map(count_spans, PATTERNS),
        sha2(format_spans(f"filter(spans, s -> s.kind <> '{TAGGED}')"), 256).alias(
            "base_sha256"
        ),
        format_spans("spans").alias("spans"),
        count_spans(TAGGED),
    )


def find_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains benchmark passages, and from which benchmark items."""
    return contamination_report(
        *(
            read_corpus_table(spark, data_dir, name)
            for name in ("documents", "benchmark")
        )
    )


def classify_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality. Only positive labels outside the held-out fold are used for training."""
    trusted = training_labels(spark, data_dir, "quality").filter("quality = 1")
    model, scores = score_quality(
        read_corpus_table(spark, data_dir, "documents"), trusted
    )
    return _select_predictions(scores, "quality").withColumn("prior", lit(model.prior))


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to WARC files, make them seekable, and return metadata for each record, read back by offset."""

    def parse_page_id(record_id_col: str) -> Column:
        return regexp_extract(record_id_col, ":(-?[0-9]*)>$", 1).try_cast("bigint")

    scratch_dir = scratch_folder(spark, "warc")
    archives = warc.write_archives(
        read_corpus_table(spark, data_dir, "pages"), scratch_dir / "streams"
    )
    if (
        failure := warc.normalize_archives(archives, scratch_dir / "seekable")
        .filter("error IS NOT NULL")
        .first()
    ):
        raise OSError(f"{failure.source} cannot be read back: {failure.error}")
    return warc.read_records(warc.read_index(spark, scratch_dir / "seekable")).select(
        parse_page_id("record_id").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        parse_page_id("refers_to").alias("refers_to"),
    )


PAGE_RECORDS_SQL = """
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload, sha1(coalesce(html, '')) AS hex FROM pages
), grouped AS (
    SELECT *, min(page_id) OVER (PARTITION BY payload) AS first_id FROM payloads
)
SELECT page_id, strlen(payload) AS payload_bytes,
    array_to_string([
        substr('ABCDEFGHIJKLMNOPQRSTUVWXYZ234567',
               1 + ((('0x' || substr(hex, 1 + 5 * (i // 4), 5))::BIGINT >> (15 - 5 * (i % 4))) & 31), 1)
        FOR i IN range(32)
    ], '') AS payload_digest,
    if(page_id = first_id, 'response', 'revisit') AS record_type,
    nullif(first_id, page_id) AS refers_to
FROM grouped
"""


def classify_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity using models trained on the labeled documents outside the held-out fold."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return _select_predictions(
        fit_toxicity(docs, training_labels(spark, data_dir, "toxic")).score(docs),
        "toxic",
    )


def link_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link same-label vectors with cosine similarity >= 0.98 and return each vector's link count and component."""
    return link_near_vectors(read_corpus_table(spark, data_dir, "embeddings"))


VECTOR_COMPONENTS_SQL = """
WITH RECURSIVE usable AS (
    SELECT vec_id, label, embedding::DOUBLE[] AS v FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding) AND len([x FOR x IN embedding IF x <> 0]) > 0
), links AS (
    SELECT a.vec_id, b.vec_id AS other FROM usable a JOIN usable b ON a.label = b.label AND a.vec_id <> b.vec_id
    WHERE CASE WHEN len(a.v) = len(b.v) THEN list_cosine_similarity(a.v, b.v) >= 0.98 END
), reached(vec_id, other) AS (
    SELECT vec_id, vec_id FROM embeddings
    UNION
    SELECT reached.vec_id, links.other FROM reached JOIN links ON links.vec_id = reached.other
)
SELECT vec_id, (SELECT count(*) FROM links WHERE links.vec_id = reached.vec_id) AS n_links,
    min(other) AS component_id, min(other) = vec_id AS kept
FROM reached GROUP BY vec_id
"""


def encode_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, a digest of its token ids, and a digest of the decoded text."""
    tokenizer = Tokenizer.load(spark)
    docs = read_corpus_table(spark, data_dir, "documents")
    return docs.select(
        "doc_id", tokenizer.round_trip(col("text"), as_packed=True).alias("trip")
    ).selectExpr(
        "doc_id",
        "length(trip.ids) DIV 4 AS n_tokens",
        "sha2(trip.ids, 256) AS ids_sha256",
        "sha2(trip.decoded, 256) AS decoded_sha256",
    )


def count_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report document counts by token length, with quantiles and retention under each context limit."""
    return length_report(
        length_histogram(
            read_corpus_table(spark, data_dir, "documents"), Tokenizer.load(spark)
        )
    )


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster of exact and near-duplicates, and whether it is the representative to keep."""
    return near_duplicate_clusters(
        read_corpus_table(spark, data_dir, "documents")
    ).drop("n_rows")


def _select_predictions(scores: DataFrame, label: str) -> DataFrame:
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    extra_cols = [name for name in scores.columns if name not in ("doc_id", "score")]
    return scores.select(
        "doc_id", is_held_out(label).alias("held_out"), "score", predicted, *extra_cols
    )
