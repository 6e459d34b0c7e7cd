"""Queries on manual annotation documents."""

from pyspark.sql import DataFrame, SparkSession

from turnwise.jobs.expansion import (
    AnnotationChunkTable,
    combine_sources,
    expand_documents,
)
from turnwise.operators.audio import formats_by_file
from turnwise.operators.datasets import annotation_chunks, clip_chunks, document_status
from turnwise.operators.frames import summarize
from turnwise.plans.clips import CUT_CLIPS_SQL, read_clips
from turnwise.plans.recordings import CUT_SAMPLES_SQL, READABLE_RECORDINGS_SQL
from turnwise.session import run_concurrently
from turnwise.sources.annotations import (
    explode_monologues,
    earliest_saves,
    latest_documents,
)
from turnwise.sources.tables import read_table, stream_table
from turnwise.storage.scratch import scratch_folder
from turnwise.storage.tables import StoredTable
from turnwise.streaming.annotations import current_monologues, follow_saves


def read_annotation_monologues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per monologue in each file's latest version, without validation."""
    monologues = explode_monologues(
        latest_documents(read_table(spark, data_dir, "annotation_files"))
    )
    return monologues.selectExpr(
        "annotation_file",
        "monologue_no",
        "conversation_id",
        "audio_file",
        "label",
        "start_s",
        "end_s",
    )


def validate_annotation_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the first issue in each annotation file that would make its expansion fail or drop monologues."""
    versions = read_table(spark, data_dir, "annotation_files")
    version_counts = summarize(
        versions, ["annotation_file"], "count(DISTINCT saved_at) AS n_saves"
    )
    return version_counts.join(
        document_status(_documents_with_formats(spark, data_dir)), "annotation_file"
    ).drop("skipped")


def expand_annotations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split annotated monologues into labeled training chunks, write their audio, and return the chunks."""
    versions = read_table(spark, data_dir, "annotation_files")
    recordings = read_table(spark, data_dir, "recordings")
    chunks = expand_documents(
        versions, recordings, scratch_folder(spark, "annotation-chunks")
    ).dataset()
    key_columns = ("source AS annotation_file", "monologue_no", "chunk_no")
    return chunks.selectExpr(
        *key_columns,
        "conversation_id",
        "label",
        "audio",
        "start_ms",
        "end_ms",
        "duration",
        "pcm_md5",
    )


def upsert_resaved_annotations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a chunk table from each file's earliest version, upsert the latest, and return each chunk's outcome."""
    versions = read_table(spark, data_dir, "annotation_files")
    table = AnnotationChunkTable(
        StoredTable(spark, scratch_folder(spark, "annotation-chunks"))
    )
    table.apply(earliest_saves(versions))
    return table.apply(versions)


def combine_annotation_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one dataset from documents and clip folders, and return each source's contribution per speaker."""
    from_documents, from_clips = run_concurrently(
        spark,
        lambda: annotation_chunks(_documents_with_formats(spark, data_dir)),
        lambda: clip_chunks(read_clips(spark, data_dir)),
    )
    return combine_sources(from_documents, from_clips, scratch_folder(spark, "dataset"))


def stream_annotation_upserts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert monologues from a stream of annotation file versions and return the current monologues."""
    output = scratch_folder(spark, "monologues")
    follow_saves(
        stream_table(spark, data_dir, "annotation_files"), output
    ).awaitTermination()
    monologues = current_monologues(spark, output)
    return monologues.selectExpr(
        "annotation_file", "monologue_no", "label", "start_ms", "end_ms", "saved_at"
    )


def _documents_with_formats(spark: SparkSession, data_dir: str) -> DataFrame:
    versions = read_table(spark, data_dir, "annotation_files")
    formats = formats_by_file(read_table(spark, data_dir, "recordings"))
    return formats.attach(
        latest_documents(versions), "annotation_file", "left", log=versions
    )


# Each file's earliest ({order} = ASC) or latest ({order} = DESC) version, with its list of monologues.
SELECTED_SAVES_SQL = """
SELECT annotation_file, audio_file, saved_at, if(json_valid(body), body, NULL)::JSON AS document,
       if(json_type(document, '$.monologues') = 'ARRAY', json_extract(document, '$.monologues[*]'), NULL) AS items
FROM annotation_files QUALIFY row_number() OVER (PARTITION BY annotation_file ORDER BY saved_at {order}) = 1
"""

SELECTED_MONOLOGUES_SQL = f"""
SELECT annotation_file, (place - 1)::INT AS monologue_no, parse_filename(annotation_file, true) AS conversation_id,
       audio_file, saved_at, item, lower(item ->> '$.speaker.id') AS label,
       try_cast(json_extract(item, '$.start')::VARCHAR AS DOUBLE) AS start_s,
       try_cast(json_extract(item, '$.end')::VARCHAR AS DOUBLE) AS end_s,
       coalesce(label IS NOT NULL AND start_s >= 0 AND start_s < end_s AND isfinite(end_s), false) AS usable,
       try_cast(round_even(start_s * 1000, 0) AS BIGINT) AS from_ms,
       try_cast(round_even(end_s * 1000, 0) AS BIGINT) AS to_ms
FROM (SELECT *, unnest(items) AS item, generate_subscripts(items, 1) AS place FROM ({SELECTED_SAVES_SQL}))
"""

SELECTED_CHUNKS_SQL = f"""
SELECT *, ((start_ms - from_ms) // 2000)::INT AS chunk_no, least(start_ms + 2000, to_ms) AS end_ms
FROM (SELECT *, unnest(range(from_ms, to_ms - 499, 2000)) AS start_ms FROM ({SELECTED_MONOLOGUES_SQL}) WHERE usable)
"""

LATEST_MONOLOGUES_SQL = SELECTED_MONOLOGUES_SQL.format(order="DESC")

MONOLOGUES_SQL = f"""
SELECT annotation_file, monologue_no, conversation_id, audio_file, label, start_s, end_s
FROM ({LATEST_MONOLOGUES_SQL})
"""

CURRENT_MONOLOGUES_SQL = f"""
SELECT annotation_file, monologue_no, label, from_ms AS start_ms, to_ms AS end_ms, saved_at
FROM ({LATEST_MONOLOGUES_SQL}) WHERE usable
"""

DOCUMENT_STATUS_SQL = f"""
SELECT annotation_file, n_saves, coalesce(len(items), 0) AS n_monologues, coalesce(skipped, 0) AS n_bad,
       CASE WHEN json_type(document) IS DISTINCT FROM 'OBJECT' THEN 'bad_json'
            WHEN items IS NULL THEN 'no_list'
            WHEN audio_file IS NULL OR audio_file NOT IN (SELECT path FROM recordings) THEN 'audio_missing'
            WHEN audio_file NOT IN (SELECT path FROM ({READABLE_RECORDINGS_SQL})) THEN 'audio_unreadable'
            WHEN skipped > 0 THEN 'bad_monologues' ELSE 'ok' END AS status
FROM ({SELECTED_SAVES_SQL.format(order="DESC")})
JOIN (SELECT annotation_file, count(DISTINCT saved_at) AS n_saves FROM annotation_files GROUP BY ALL)
    USING (annotation_file)
LEFT JOIN (SELECT annotation_file, count(*) AS skipped FROM ({LATEST_MONOLOGUES_SQL}) WHERE NOT usable GROUP BY ALL)
    USING (annotation_file)
"""

ANNOTATION_DATASET_SQL = f"""
SELECT annotation_file, monologue_no, chunk_no, conversation_id, label,
       concat(parse_filename(path, true), '-monologue_', monologue_no, '-', label, '-chunk_', chunk_no, '.wav')
           AS audio,
       start_ms, end_ms, (end_ms - start_ms) / 1000 AS duration, md5({CUT_SAMPLES_SQL}) AS pcm_md5
FROM ({SELECTED_CHUNKS_SQL.format(order="DESC")}) JOIN ({READABLE_RECORDINGS_SQL}) ON path = audio_file
"""

CHUNK_CHANGES_SQL = f"""
SELECT annotation_file, monologue_no, chunk_no,
       CASE WHEN a.label IS NULL THEN 'inserted' WHEN b.label IS NULL THEN 'deleted'
            WHEN a.label = b.label AND a.start_ms = b.start_ms AND a.end_ms = b.end_ms THEN 'unchanged'
            ELSE 'updated' END AS outcome,
       coalesce(b.label, a.label) AS label, coalesce(b.start_ms, a.start_ms) AS start_ms,
       coalesce(b.end_ms, a.end_ms) AS end_ms
FROM ({SELECTED_CHUNKS_SQL.format(order="ASC")}) a
FULL JOIN ({SELECTED_CHUNKS_SQL.format(order="DESC")}) b USING (annotation_file, monologue_no, chunk_no)
"""

SOURCE_CONTRIBUTIONS_SQL = f"""
SELECT label, count(*) FILTER (annotated) AS annotation_chunks, sum(if(annotated, ms, 0))::BIGINT AS annotation_ms,
       count(*) FILTER (NOT annotated) AS clip_chunks, sum(if(annotated, 0, ms))::BIGINT AS clip_ms,
       count(DISTINCT conversation_id) AS n_conversations
FROM (
    SELECT label, conversation_id, end_ms - start_ms AS ms, true AS annotated FROM ({ANNOTATION_DATASET_SQL})
    UNION ALL SELECT label, conversation_id, end_ms - start_ms, false FROM ({CUT_CLIPS_SQL})
) GROUP BY label
"""
