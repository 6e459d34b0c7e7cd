"""Write pages to WARC archives, make whole-file gzip archives seekable, and read records by index.

An archive compressed as a single gzip stream is not splittable: one task must read it sequentially.
``normalize_archives`` decompresses it once, writes each record as a separate gzip member, and stores the member
offsets in a sidecar index. This allows random access, so Spark can partition reads by index entry instead of by file.
"""

import gzip
import hashlib
import io
import json
import uuid
import zlib
from collections.abc import Callable, Iterator
from itertools import chain, groupby
from operator import itemgetter
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from turnwise.llm import warc_format
from turnwise.operators.frames import limit_arrow_batch_size, summarize
from turnwise.operators.skew import Lookup
from turnwise.storage.filesystems import ArrowFiles
from turnwise.storage.folders import Folder, Location
from turnwise.storage.scratch import materialize

INDEX_SUFFIX = ".idx"

# Roll over to a new archive after this many uncompressed bytes.
ARCHIVE_BYTES = 256 << 20

_BATCH_BYTES = 4 << 20

_INDEX_SCHEMA = "archive STRING, offset BIGINT, length BIGINT, record_type STRING, record_id STRING, url STRING"
_RECORDS_SCHEMA = (
    "archive STRING, offset BIGINT, record_id STRING, record_type STRING, url STRING, date STRING, refers_to STRING,"
    " payload BINARY, payload_bytes BIGINT, payload_digest STRING, digest_matches BOOLEAN"
)


def write_archives(
    pages: DataFrame,
    folder: Location,
    min_revisit_bytes: int = 0,
    collection: str = "pages",
    date: str = "1970-01-01T00:00:00Z",
) -> DataFrame:
    """Write one record per (page_id, url, html) row to single-stream gzip archives. Returns (path, n_records).

    The payload is the UTF-8 encoded html. Null html becomes an empty payload, and a missing url becomes about:blank.
    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest id is written as
    a response record and the others as revisit records. Rows with a null id, or the same id as the response, are also
    written as responses. Pages are never split across records. Other columns are ignored, and empty input produces
    no archives.

    Use only the returned paths. A failed task may leave orphaned files, and its retry writes new ones.
    """
    target = Folder.at(pages.sparkSession, folder).create().for_tasks()
    payloads = pages.selectExpr(
        "page_id", "url", "binary(coalesce(html, '')) AS payload"
    )
    # SHA-1 has known collisions, so deduplicate on SHA-256.
    payloads = payloads.selectExpr(
        "*", "unhex(sha2(payload, 256)) AS sha256", "xxhash64(payload) AS key"
    )
    eligible = payloads.where(
        f"page_id IS NOT NULL AND length(payload) >= {min_revisit_bytes}"
    )
    originals = summarize(
        eligible,
        ["key", "sha256"],
        "min(struct(page_id, url)) AS first",
        "count(*) AS n",
    ).where("n > 1")
    lookup = Lookup.of(
        summarize(originals, ["key"], "collect_list(struct(sha256, first)) AS shared"),
        "key",
    )
    original_expr = "get(filter(shared, s -> s.sha256 = sha256 AND s.first.page_id < page_id), 0).first AS original"
    annotated = lookup.attach(payloads, "page_id, url", "left").selectExpr(
        "page_id", "url", "payload", original_expr
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        records = (
            warc_format.build_page_record(page, collection, date)
            for page in _rows(batches)
        )
        for first_record in records:
            path = f"{target.uri}/{uuid.uuid4().hex}.warc.gz"
            n_records = 0
            with target.files.writer(path) as file, gzip.GzipFile(
                "", "wb", 1, file, mtime=0
            ) as stream:
                for n_records, record in enumerate(
                    chain([first_record], records), start=1
                ):
                    stream.write(record)
                    if stream.size >= ARCHIVE_BYTES:
                        break
            yield {"path": path, "n_records": n_records}

    return materialize(
        _map_rows(annotated, write_partition, "path STRING, n_records BIGINT"),
        "archives",
    )


def normalize_archives(
    archives: DataFrame, folder: Location, level: int = 6
) -> DataFrame:
    """Rewrite each archive listed in ``path`` with one gzip member per record and a JSON Lines sidecar index.

    Inputs may be single-member gzip, multi-member gzip or uncompressed. Headers and content are preserved byte for
    byte. Returns source, path, n_records and error. For a corrupt or missing input, the records read before the
    failure are kept and error describes the failure. Null and duplicate paths are ignored. Task retries are idempotent.
    """
    target = Folder.at(archives.sparkSession, folder).create().for_tasks()

    def normalize_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for source in map(itemgetter("path"), _rows(batches)):
            stem = source.rpartition("/")[2].removesuffix(".gz").removesuffix(".warc")
            name = f"{hashlib.sha256(source.encode()).hexdigest()[:16]}-{stem}.warc.gz"
            n_records, error = _rewrite_archive(source, target, name, level)
            if error:
                _rewrite_archive(source, target, name, level, stop_after=n_records)
            yield {
                "source": source,
                "path": f"{target.uri}/{name}",
                "n_records": n_records,
                "error": error,
            }

    paths = archives.select("path").dropna().distinct()
    repartitioned = paths.repartition(max(paths.count(), 1))
    results = _map_rows(
        repartitioned,
        normalize_partition,
        "source STRING, path STRING, n_records BIGINT, error STRING",
    )
    return materialize(results, "archives")


def read_index(spark: SparkSession, folder: Location) -> DataFrame:
    """Read the sidecar indexes of normalized archives: archive, offset, length, record_type, record_id and url."""
    folder = Folder.at(spark, folder)
    entries = (
        spark.read.schema(_INDEX_SCHEMA)
        .option("pathGlobFilter", f"*{INDEX_SUFFIX}")
        .json(folder.uri)
    )
    return entries.withColumn(
        "archive", concat(lit(f"{folder.for_tasks().uri}/"), "archive")
    )


def read_records(index: DataFrame) -> DataFrame:
    """Fetch the records for the given index entries, reading only their byte ranges.

    The payload excludes the HTTP header, if any. Its length and base32 SHA-1 are computed, and digest_matches
    compares that digest with the recorded one. Revisit records report the recorded length and digest instead.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for archive, entries in groupby(_rows(batches), itemgetter("archive")):
            with ArrowFiles(archive).reader(archive) as file:
                for entry in entries:
                    yield entry | _parse_record(
                        gzip.decompress(file.read_at(entry["length"], entry["offset"]))
                    )

    return _map_rows(
        index.select("archive", "offset", "length"), read_partition, _RECORDS_SCHEMA
    )


def _rewrite_archive(
    source: str, target: Folder, name: str, level: int, stop_after: int = -1
) -> tuple[int, str | None]:
    """Rewrite and index one archive, returning (n_records, error).

    Records are streamed, so a corrupt one may be partially written. Rerun with ``stop_after`` to exclude it.
    """
    n_records, path = 0, f"{target.uri}/{name}"
    # Commit the index last so it never references a missing archive.
    with target.files.writer(path + INDEX_SUFFIX) as index, target.files.writer(
        path
    ) as archive:
        try:
            with ArrowFiles(source).reader(source) as file:
                stream = _open_decompressed(file)
                while n_records != stop_after and (
                    header := warc_format.read_header(stream)
                ):
                    offset, compressor = archive.tell(), zlib.compressobj(
                        level, wbits=16 + zlib.MAX_WBITS
                    )
                    for chunk in chain(
                        [header.raw],
                        warc_format.read_block(stream, header),
                        [warc_format.RECORD_END],
                    ):
                        archive.write(compressor.compress(chunk))
                    archive.write(compressor.flush())
                    entry = {
                        "archive": name,
                        "offset": offset,
                        "length": archive.tell() - offset,
                        **_record_identifiers(header),
                    }
                    index.write(json.dumps(entry).encode() + b"\n")
                    n_records += 1
        except (
            warc_format.MalformedRecordError,
            gzip.BadGzipFile,
            zlib.error,
            EOFError,
            FileNotFoundError,
        ) as error:
            return n_records, f"{type(error).__name__}: {error}"
    return n_records, None


def _open_decompressed(file: pa.NativeFile) -> BinaryIO:
    is_gzip = file.read(2) == b"\x1f\x8b"
    file.seek(0)
    return (
        gzip.GzipFile(fileobj=file, mode="rb") if is_gzip else io.BufferedReader(file)
    )


def _record_identifiers(header: warc_format.RecordHeader) -> dict:
    field = header.fields.get
    return {
        "record_type": field("warc-type"),
        "record_id": field("warc-record-id"),
        "url": field("warc-target-uri"),
    }


def _parse_record(record: bytes) -> dict:
    stream = io.BytesIO(record)
    header = warc_format.read_header(stream)
    field = header.fields.get
    http_header = b""
    payload = b"".join(warc_format.read_block(stream, header))
    if field("content-type", "").startswith("application/http"):
        http_header, _, payload = payload.partition(b"\r\n\r\n")
    algorithm, _, recorded_digest = field("warc-payload-digest", "").partition(":")
    recorded_digest = recorded_digest.upper() if algorithm.lower() == "sha1" else None
    if field("warc-type") == "revisit":
        length = warc_format.parse_fields(http_header).get("content-length", "")
        content = {
            "payload_bytes": int(length) if length.isdecimal() else None,
            "payload_digest": recorded_digest,
        }
    else:
        digest = warc_format.payload_digest(payload)
        content = {
            "payload": payload,
            "payload_bytes": len(payload),
            "payload_digest": digest,
        }
        content["digest_matches"] = (
            digest == recorded_digest if recorded_digest else None
        )
    return {
        **_record_identifiers(header),
        "date": field("warc-date"),
        "refers_to": field("warc-refers-to"),
        **content,
    }


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    return (row for batch in batches for row in batch.to_pylist())


def _map_rows(
    df: DataFrame, map_fn: Callable[..., Iterator[dict]], output_schema: str
) -> DataFrame:
    """Apply a function that yields dicts via ``mapInArrow``, buffering its output into size-bounded batches."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(output_schema))

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffered_bytes = [], 0
        for row in map_fn(batches):
            buffer.append(row)
            buffered_bytes += 500 + len(row.get("payload", b""))
            if buffered_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(buffer, arrow_schema)
                buffer, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(buffer, arrow_schema)

    limit_arrow_batch_size(df.sparkSession)
    return df.mapInArrow(map_partition, output_schema)
