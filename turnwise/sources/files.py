"""Readers that load directories of audio and annotation files into the input table schemas.

A file is opened only if a job uses its ``content``; listing, labeling and splitting require no decoding.
"""

import os
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import concat, lit

from turnwise.functions.names import stem
from turnwise.operators.frames import create_local_dataframe, summarize
from turnwise.sources.chunks import resolve_audio
from turnwise.storage.folders import Folder, Location

Paths = str | os.PathLike | Sequence[str | os.PathLike]


def read_recordings(
    spark: SparkSession, paths: Paths, pattern: str = "*.wav"
) -> DataFrame:
    """Recursively read audio files as ``recordings``. The ID is a path hash, so it is stable across reruns."""
    files = _scan(spark, paths, recursiveFileLookup="true", pathGlobFilter=pattern)
    return files.selectExpr(
        "xxhash64(path) >>> 1 AS recording_id", "path", "modified_at", "content"
    )


def read_clip_folders(spark: SparkSession, conversation_dirs: Paths) -> DataFrame:
    """Read ``{speaker}/{name}.wav`` files from a conversation directory, a list of directories or a glob."""
    files = _scan(
        spark, [f"{folder}/*/*.wav" for folder in _as_list(conversation_dirs)]
    )
    return files.select("path", "modified_at", "content")


def read_corpus(spark: SparkSession, root: Paths) -> DataFrame:
    """Recursively read the WAV and FLAC files under a corpus root."""
    return _scan(spark, root, recursiveFileLookup="true", pathGlobFilter="*.{wav,flac}")


def read_chunk_audio(chunks: DataFrame, audio_root: str) -> DataFrame:
    """Return ``chunk_id`` and ``content`` for chunks whose ``audio`` path matches a file under ``audio_root``."""
    root_uri = Folder.at(chunks.sparkSession, audio_root).uri
    files = _scan(chunks.sparkSession, root_uri, recursiveFileLookup="true")
    # Strip the scheme and host from the join key: Spark includes them, but absolute paths in a table may not.
    join_key_template = "regexp_replace({}, '^[^/:]+:(//[^/]*)?', '') AS file"
    chunk_paths = resolve_audio(chunks, root_uri).selectExpr(
        "chunk_id", join_key_template.format("audio")
    )
    return (
        chunk_paths.hint("shuffle_hash")
        .join(files.selectExpr(join_key_template.format("path"), "content"), "file")
        .drop("file")
    )


def read_annotation_files(
    spark: SparkSession,
    paths: Paths,
    recordings: DataFrame,
    pairs: DataFrame | None = None,
) -> DataFrame:
    """Recursively read JSON documents as ``annotation_files``, using the modification time as ``saved_at``.

    ``pairs`` (annotation_file, audio_file) maps documents to recordings, using paths as Spark lists them.
    If it is omitted, documents are joined to recordings on the file stem. With no match or multiple
    matches, ``audio_file`` is null and downstream jobs report the document.
    """
    documents = _scan(
        spark, paths, recursiveFileLookup="true", pathGlobFilter="*.json"
    ).selectExpr(
        "path AS annotation_file",
        f"{stem('path')} AS stem",
        "modified_at AS saved_at",
        "CAST(content AS STRING) AS body",
    )
    if pairs is None:
        audio_by_stem = summarize(
            recordings,
            [f"{stem('path')} AS stem"],
            "IF(count(*) = 1, max(path), NULL) AS audio_file",
        )
        joined = documents.join(audio_by_stem, "stem", "left")
    else:
        joined = documents.join(pairs, "annotation_file", "left")
    return joined.select("annotation_file", "audio_file", "saved_at", "body")


def read_pairs(
    spark: SparkSession, path: str, annotation_root: str, audio_root: str | None
) -> DataFrame:
    """Read annotation-to-audio ``pairs`` from a CSV file, prefixing each path with its root if one is given."""

    def prepend_root(root: str | None, col_name: str) -> Column:
        return concat(
            lit(f"{Folder.at(spark, root).uri}/" if root else ""), col_name
        ).alias(col_name)

    pairs = spark.read.csv(
        path,
        "annotation_file STRING, audio_file STRING",
        header=True,
        enforceSchema=False,
    )
    return pairs.select(
        prepend_root(annotation_root, "annotation_file"),
        prepend_root(audio_root, "audio_file"),
    )


def read_annotated_recordings(
    spark: SparkSession, pairs: Mapping[Location, Location]
) -> tuple[DataFrame, DataFrame]:
    """Read ``annotation_files`` and ``recordings`` from a mapping of annotation paths to audio paths."""
    document_uris, audio_uris = (
        [Folder.at(spark, path).uri for path in paths]
        for paths in (pairs.keys(), pairs.values())
    )
    records = [
        {"annotation_file": document, "audio_file": audio}
        for document, audio in zip(document_uris, audio_uris)
    ]
    pairs_df = create_local_dataframe(
        spark, records, "annotation_file STRING, audio_file STRING"
    )
    recordings = read_recordings(spark, sorted(set(audio_uris)), "*")
    return read_annotation_files(spark, document_uris, recordings, pairs_df), recordings


def _scan(spark: SparkSession, paths: Paths, **options: str) -> DataFrame:
    files = spark.read.format("binaryFile").options(**options).load(_as_list(paths))
    return files.selectExpr(
        "path", "length AS size_bytes", "modificationTime AS modified_at", "content"
    )


def _as_list(paths: Paths) -> list[str]:
    return [
        os.fspath(path)
        for path in ([paths] if isinstance(paths, (str, os.PathLike)) else paths)
    ]
