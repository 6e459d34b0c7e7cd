"""Build training chunks from annotations and clip folders."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from turnwise.functions.names import chunk_name
from turnwise.operators.audio import (
    as_wav,
    chunk_cuts,
    cut_spans,
    ids_by_file,
    window_audio,
)
from turnwise.operators.datasets import (
    DURATION,
    chunk_changes,
    document_status,
    name_clip_chunks,
)
from turnwise.operators.frames import summarize
from turnwise.operators.segments import chunk_spans
from turnwise.session import run_concurrently
from turnwise.settings import CHUNK_LIMITS, ChunkLimits
from turnwise.sources.annotations import latest_documents, usable_monologues
from turnwise.sources.chunks import DATASET_COLUMNS
from turnwise.sources.clips import number_clips, with_speaker
from turnwise.storage.files import write_files
from turnwise.storage.folders import Location
from turnwise.storage.scratch import checkpoint
from turnwise.storage.tables import Output, StoredTable

_MANIFEST_COLUMNS = (
    "chunk_id",
    *DATASET_COLUMNS,
    "source",
    "monologue_no",
    "chunk_no",
    "start_ms",
    "end_ms",
    "pcm_md5",
)


class Expansion(Output):
    """The output folder of ``expand_documents`` or ``expand_clips``."""

    def dataset(self) -> DataFrame:
        """Return one row per chunk_id with conversation_id, label, audio (file name), duration and lineage."""
        return self.table("dataset").read()

    def audio(self) -> DataFrame:
        """Return each chunk_id with its WAV bytes in ``content``.

        The ID includes the source, so chunks with the same name never overwrite each other. Storing the
        audio in a table avoids the small-files problem with billions of chunks.
        """
        return (
            self.table("audio")
            .read()
            .filter("chunk_id IS NOT NULL")
            .select("chunk_id", "content")
        )

    def problems(self) -> DataFrame:
        """Return the inputs that were fully or partially rejected."""
        return self.table("problems").read()

    def export_files(self, output: Location, overwrite: bool = False) -> DataFrame:
        """Export each chunk to ``files/{hash of source}/{audio}`` and return an index with its path in ``file``."""
        out = Output.at(self.spark, output).claim(overwrite)
        manifest = self.dataset().selectExpr(
            "chunk_id", *DATASET_COLUMNS, "concat(md5(source), '/', audio) AS file"
        )
        files = write_files(
            manifest.hint("shuffle_hash").join(self.audio(), "chunk_id"),
            out.folder / "files",
            "file",
        )
        return out.table("index").replace(files)


def expand_documents(
    revisions: DataFrame,
    recordings: DataFrame,
    output: Location,
    overwrite: bool = False,
    limits: ChunkLimits = CHUNK_LIMITS,
) -> Expansion:
    """Split the monologues in each annotation file's latest revision into labeled chunks.

    The monologues are joined onto the audio so that the audio is read once and not shuffled.
    """
    out = Expansion.at(revisions.sparkSession, output).claim(overwrite)
    latest_revisions, recording_lookup = run_concurrently(
        out.spark,
        lambda: checkpoint(latest_documents(revisions)),
        lambda: ids_by_file(recordings),
    )
    documents = recording_lookup.attach(latest_revisions, "annotation_file", "left")
    monologues = usable_monologues(documents.filter("recording_id IS NOT NULL")).select(
        "recording_id",
        "annotation_file",
        "conversation_id",
        "monologue_no",
        "label",
        "start_ms",
        "end_ms",
    )
    chunks = as_wav(chunk_cuts(cut_spans(monologues, recordings), limits)).selectExpr(
        "* EXCEPT (chunk_no)",
        "int(chunk_no) AS chunk_no",
        "annotation_file AS source",
        "concat(annotation_file, '#', monologue_no, '-', chunk_no) AS chunk_id",
        f"{chunk_name('path', 'label')} AS audio",
        DURATION,
    )
    # As in expand_clips, rows with a null chunk_id are used to identify unreadable recordings.
    audio = out.table("audio").replace(
        chunks.select(*_MANIFEST_COLUMNS, "recording_id", "length_ms", "content")
    )
    unreadable = (
        audio.filter("length_ms IS NULL")
        .selectExpr("recording_id", "true AS unreadable")
        .distinct()
    )
    audio_error_expr = "CASE WHEN recording_id IS NULL THEN 'audio_missing' WHEN unreadable THEN 'audio_unreadable' END"
    statuses = document_status(
        documents.join(unreadable, "recording_id", "left"), audio_error_expr
    )
    dataset = audio.filter("chunk_id IS NOT NULL").select(*_MANIFEST_COLUMNS)
    out.replace_all(dataset=dataset, problems=statuses.filter("status <> 'ok'"))
    return out


def expand_clips(
    clips: DataFrame,
    output: Location,
    overwrite: bool = False,
    limits: ChunkLimits = CHUNK_LIMITS,
) -> Expansion:
    """Split labeled clips into labeled chunks.

    The audio is read once and never shuffled. A clip that produces no chunks gets a placeholder row with
    a null chunk_id in the audio table. These rows are used to report unreadable clips.
    """
    out = Expansion.at(clips.sparkSession, output).claim(overwrite)
    audio_chunks = as_wav(
        window_audio(clips.select("path", "content"), limits, keep_empty=True)
    ).selectExpr(
        "concat(path, '#', chunk_no) AS chunk_id",
        "path",
        "int(chunk_no) AS chunk_no",
        "length_ms IS NOT NULL AS readable",
        "start_ms",
        "end_ms",
        "pcm_md5",
        "content",
    )
    audio, numbered_clips = run_concurrently(
        out.spark,
        lambda: out.table("audio").replace(audio_chunks),
        lambda: number_clips(clips.select("path")),
    )
    chunks = name_clip_chunks(
        with_speaker(audio.filter("chunk_id IS NOT NULL").join(numbered_clips, "path"))
    )
    unreadable_clips = audio.filter("NOT readable").selectExpr(
        "path", "'audio_unreadable' AS status"
    )
    out.replace_all(
        dataset=chunks.withColumnRenamed("path", "source").selectExpr(
            *_MANIFEST_COLUMNS
        ),
        problems=unreadable_clips,
    )
    return out


def write_embedded_dataset(
    chunks: DataFrame, embeddings: DataFrame, output: Location
) -> DataFrame:
    """Join embeddings on chunk_id and write the ``dataset`` table. Unmatched chunks get a null ``embedding``."""
    joined = chunks.drop("embedding").join(embeddings.hint("merge"), "chunk_id", "left")
    return Output.at(chunks.sparkSession, output).table("dataset").replace(joined)


def combine_sources(
    annotation_chunks: DataFrame, clip_chunks: DataFrame, output: Location
) -> DataFrame:
    """Write the union of annotation and clip chunks, and return per-speaker totals for each source type."""
    combined = annotation_chunks.selectExpr(
        *DATASET_COLUMNS, "'annotation' AS route"
    ).union(clip_chunks.selectExpr(*DATASET_COLUMNS, "'clip'"))
    agg_exprs = []
    for source_type in ("annotation", "clip"):
        agg_exprs.append(f"count_if(route = '{source_type}') AS {source_type}_chunks")
        agg_exprs.append(
            f"sum(IF(route = '{source_type}', bigint(rint(duration * 1000)), 0)) AS {source_type}_ms"
        )
    stored = StoredTable(combined.sparkSession, output).replace(combined)
    return summarize(
        stored,
        ["label"],
        *agg_exprs,
        "count(DISTINCT conversation_id) AS n_conversations",
    )


@dataclass(frozen=True)
class AnnotationChunkTable:
    """An incrementally updated table of the chunks in each annotation file's latest revision.

    Each file also has one marker row with a null ``chunk_no``. It records which revision is stored,
    even if that revision produced no chunks.
    """

    table: StoredTable
    limits: ChunkLimits = CHUNK_LIMITS

    def read(self) -> DataFrame:
        return self.table.read().filter("chunk_no IS NOT NULL")

    def apply(self, revisions: DataFrame) -> DataFrame:
        """Upsert revisions that are newer than the stored ones, and return each chunk's change status."""
        documents = latest_documents(revisions)
        old_chunks = None
        if self.table.exists():
            old_chunks = self.read()
            stored_revisions = (
                self.table.read()
                .filter("chunk_no IS NULL")
                .selectExpr("annotation_file", "saved_at AS held_at")
            )
            documents = documents.join(
                stored_revisions, "annotation_file", "left"
            ).filter("(saved_at <= held_at) IS NOT TRUE")
        documents = checkpoint(
            documents.select("annotation_file", "saved_at", "monologues")
        )
        chunks = chunk_spans(usable_monologues(documents), self.limits)
        updates = chunks.unionByName(
            documents.drop("monologues"), allowMissingColumns=True
        )
        self.table.upsert(updates, ["annotation_file"])
        current_chunks = self.read()
        return chunk_changes(
            current_chunks.limit(0) if old_chunks is None else old_chunks,
            current_chunks,
        )
