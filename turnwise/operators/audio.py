"""JVM-side format detection and slicing of PCM audio.

Audio slices are stored as raw sample bytes in ``pcm``, alongside sample_rate, channels and sample_bits.
"""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, desc

from turnwise.functions import wav
from turnwise.functions.times import chunk_count
from turnwise.operators.frames import explode_range, over, summarize
from turnwise.operators.routing import map_side_left_join
from turnwise.operators.skew import Lookup, salted_join
from turnwise.settings import CHUNK_LIMITS, ChunkLimits

PCM_COLUMNS = ("pcm", "sample_rate", "channels", "sample_bits")

# Page duration used when a recording must be distributed across tasks.
PAGE_MS = 30_000

# Approximate per-row limits on sliced bytes and on total span duration.
SLICED_BYTES = 64 << 20
_SPAN_LIST_MS = 600_000

# A recording with more span batches than this is skewed and is sliced across multiple tasks. Only the most skewed
# recordings are collected: any other accounts for less than 0.1% of all spans.
SKEW_THRESHOLD_LISTS = 200
_MAX_SKEWED_RECORDINGS = 1000

# Above this many tasks per core, a single straggler no longer dominates stage runtime.
TASKS_PER_CORE = 4

# Error status of a row left-joined to ``recording_formats``, or null if its recording is usable.
AUDIO_ERROR_STATUS = "CASE WHEN path IS NULL THEN 'audio_missing' WHEN length_ms IS NULL THEN 'audio_unreadable' END"


def with_format(files: DataFrame) -> DataFrame:
    """Add sample_rate, channels, sample_bits, n_frames, length_ms and data_offset; null if unreadable."""
    return files.selectExpr(
        "*", f"inline_outer({wav.parse_supported_format('content')})"
    )


def recording_formats(recordings: DataFrame) -> Lookup:
    """Build a lookup of path and format by recording_id, excluding the audio content."""
    return Lookup.of(_read_formats(recordings).hint("rebalance"), "recording_id")


def formats_by_file(recordings: DataFrame) -> Lookup:
    """Build a format lookup by ``audio_file``, the path documents use, keeping the lowest recording_id per path."""
    first_recording_expr = "min_by(struct(*), recording_id) AS recording"
    deduplicated = summarize(
        _read_formats(recordings), ["path AS audio_file"], first_recording_expr
    )
    return Lookup.of(deduplicated.selectExpr("audio_file", "recording.*"), "audio_file")


def ids_by_file(recordings: DataFrame) -> Lookup:
    """Build a lookup of the lowest recording_id per ``audio_file`` without reading any audio."""
    return Lookup.of(
        summarize(
            recordings, ["path AS audio_file"], "min(recording_id) AS recording_id"
        ),
        "audio_file",
    )


def find_unusable_recordings(
    recordings: DataFrame, unreadable: DataFrame, turns: DataFrame
) -> DataFrame:
    """Return ``unreadable`` recordings and missing recordings referenced by ``turns``, with path and ``status``."""
    paths = recordings.select("recording_id", "path")
    unreadable_paths = paths.join(
        unreadable.select("recording_id").distinct(), "recording_id", "left_semi"
    )
    missing_ids = (
        turns.select("recording_id").distinct().join(paths, "recording_id", "left_anti")
    )
    unreadable_report = unreadable_paths.selectExpr("*", "'audio_unreadable' AS status")
    return unreadable_report.union(
        missing_ids.selectExpr("*", "NULL", "'audio_missing'")
    )


def extract_pcm(files: DataFrame) -> DataFrame:
    """Replace ``content`` with ``PCM_COLUMNS`` for the entire file; null if unreadable."""
    pcm = wav.byte_range(
        "content", "data_offset", f"data_offset + n_frames * {wav.FRAME_BYTES}"
    )
    return with_format(files).selectExpr(
        "* EXCEPT (content, n_frames, length_ms, data_offset)", f"{pcm} AS pcm"
    )


def extract_readable_pcm(files: DataFrame) -> DataFrame:
    """Apply ``extract_pcm`` and drop unreadable files."""
    return extract_pcm(files).filter("sample_rate IS NOT NULL")


def window_audio(
    files: DataFrame, limits: ChunkLimits = CHUNK_LIMITS, keep_empty: bool = False
) -> DataFrame:
    """Split each file from its start into chunks (chunk_no, start_ms, end_ms, pcm) without a shuffle.

    With ``keep_empty``, a file that is unreadable or too short yields one row with a null ``chunk_no``.
    """
    start = f"k * {limits.max_ms}"
    end = f"least((k + 1) * {limits.max_ms}, length_ms)"
    slice_spec = _SliceSpec(
        "chunk_no", chunk_count("length_ms", limits), start, end, limits.max_ms
    )
    return slice_spec.of(with_format(files), "content", keep_empty)


def rebalance_cuts(cuts: DataFrame, files: DataFrame, *key: str) -> DataFrame:
    """Repartition audio slices, if needed, ahead of processing that costs far more than slicing.

    A large scan has enough tasks to absorb file size skew, so the audio is not shuffled. In a small
    scan, one long file could cause a straggler while other cores sit idle, so the slices are repartitioned.
    """
    parallelism = files.sparkSession.sparkContext.defaultParallelism
    return (
        cuts
        if files.rdd.getNumPartitions() > TASKS_PER_CORE * parallelism
        else cuts.repartition(parallelism, *key)
    )


def window_and_rebalance(
    files: DataFrame, key: str, limits: ChunkLimits, keep_empty: bool = False
) -> DataFrame:
    """Apply ``window_audio`` to files identified by ``key`` and rebalance the resulting chunks."""
    return rebalance_cuts(
        window_audio(files.select(key, "content"), limits, keep_empty),
        files,
        key,
        "chunk_no",
    )


def page_audio(
    files: DataFrame,
    context_ms: int = 0,
    keep_empty: bool = False,
    page_ms: int = PAGE_MS,
) -> DataFrame:
    """Split each entire file into pages (page_no, start_ms, end_ms, pcm), extended by ``context_ms`` on both sides."""
    start = f"greatest(k * {page_ms} - {context_ms}, 0)"
    end = f"(k + 1) * {page_ms} + {context_ms}"
    page_count = (
        f"(greatest(n_frames * 1000 - 1, 0) DIV (sample_rate * {page_ms}L) + 1)"
    )
    return _SliceSpec("page_no", page_count, start, end, page_ms).of(
        with_format(files), "content", keep_empty
    )


def cut_spans(spans: DataFrame, recordings: DataFrame) -> DataFrame:
    """Add ``pcm`` and the recording's path and format to distinct (recording_id, start_ms, end_ms) rows.

    Spans are joined map-side, so the audio is read once, then parsed and sliced without a shuffle. A span past
    the end of its recording has empty ``pcm``. Spans of missing or unreadable recordings are dropped. Unreadable
    recordings yield placeholder rows in which every column except recording_id and path is null.
    """
    span_batches = Lookup.of(_batch_spans(spans), "recording_id")
    batch_counts = (
        span_batches.table.groupBy("recording_id")
        .count()
        .filter(f"count > {SKEW_THRESHOLD_LISTS}")
    )
    skewed_ids = [
        row.recording_id
        for row in batch_counts.orderBy(desc("count")).take(_MAX_SKEWED_RECORDINGS)
    ]
    files = recordings.select("recording_id", "path", "content")
    is_skewed = col("recording_id").isin(skewed_ids)
    if not skewed_ids:
        return _cut_map_side(span_batches, files)
    unskewed_cuts = _cut_map_side(
        replace(span_batches, table=span_batches.table.filter(~is_skewed)),
        files.filter(~is_skewed),
    )
    skewed_spans = span_batches.table.filter(is_skewed).selectExpr(
        "recording_id", "inline(spans)"
    )
    return unskewed_cuts.unionByName(
        _cut_from_pages(skewed_spans, files.filter(is_skewed))
    )


def chunk_cuts(
    cuts: DataFrame, limits: ChunkLimits = CHUNK_LIMITS, end_ms: str = "end_ms"
) -> DataFrame:
    """Split each ``cut_spans`` row into chunks from its start up to ``end_ms``, matching ``chunk_spans``.

    Rows that yield no chunks are kept, with null chunk_no, start_ms, end_ms and pcm.
    """
    spans = cuts.selectExpr(
        "* EXCEPT (start_ms, end_ms, pcm)",
        "start_ms AS from_ms",
        f"{end_ms} AS to_ms",
        "pcm AS samples",
        f"-{wav.byte_offset_at('start_ms')} AS data_offset",
    )
    start = f"from_ms + k * {limits.max_ms}"
    end = f"least(from_ms + (k + 1) * {limits.max_ms}, to_ms)"
    slice_spec = _SliceSpec(
        "chunk_no", chunk_count("to_ms - from_ms", limits), start, end, limits.max_ms
    )
    return slice_spec.of(spans, "samples", keep_empty=True).drop("from_ms", "to_ms")


def as_wav(cuts: DataFrame) -> DataFrame:
    """Encode ``pcm`` as a WAV file in ``content``, recompute ``n_frames`` and add the ``pcm_md5`` checksum."""
    return cuts.drop("n_frames").selectExpr(
        "* EXCEPT (pcm)",
        f"length(pcm) DIV {wav.FRAME_BYTES} AS n_frames",
        "md5(pcm) AS pcm_md5",
        f"{wav.encode('pcm')} AS content",
    )


def _read_formats(recordings: DataFrame) -> DataFrame:
    return with_format(recordings.select("recording_id", "path", "content")).drop(
        "content", "data_offset"
    )


@dataclass(frozen=True)
class _SliceSpec:
    """Spec for ``count`` slices of about ``length_ms``, indexed by ``name``; ``start`` and ``end`` bound slice ``k``."""

    name: str
    count: str
    start: str
    end: str
    length_ms: int

    def of(self, rows: DataFrame, data: str, keep_empty: bool) -> DataFrame:
        pcm = _pcm_slice_expr(self.start, self.end)
        slice_struct = f"named_struct('{self.name}', k, 'start_ms', {self.start}, 'end_ms', {self.end}, 'pcm', {pcm})"
        batch_size = f"greatest({SLICED_BYTES * 1000}L DIV ({self.length_ms}L * sample_rate) DIV {wav.FRAME_BYTES}, 1)"
        indices = f"sequence(first_k, least(first_k + {batch_size}, {self.count}) - 1)"
        slice_array = f"transform(array({data}), file -> transform({indices}, k -> {slice_struct}))[0]"
        inline_fn = "inline_outer" if keep_empty else "inline"
        batches = rows.selectExpr(
            "*",
            f"explode(sequence(0L, greatest({self.count} - 1, 0), {batch_size})) AS first_k",
        )
        return batches.selectExpr(
            f"* EXCEPT ({data}, data_offset, first_k)",
            f"{inline_fn}(IF(length_ms IS NOT NULL AND {self.count} > 0, {slice_array}, NULL))",
        )


def _pcm_slice_expr(start_ms: str, end_ms: str) -> str:
    return wav.byte_range(
        "file",
        f"data_offset + {wav.byte_offset_at(start_ms)}",
        f"data_offset + {wav.byte_offset_at(end_ms)}",
    )


def _batch_spans(spans: DataFrame) -> DataFrame:
    """Batch into (recording_id, spans) rows of bounded size and duration. Each sort covers at most a recording hour."""
    span_cols = [name for name in spans.columns if name != "recording_id"]
    hour_window = over(
        ["recording_id", "hour"], f"start_ms, xxhash64({', '.join(span_cols)})"
    )
    running_ms = f"sum(least(end_ms - start_ms + 100, {_SPAN_LIST_MS})) {hour_window}"
    numbered = spans.selectExpr("*", "start_ms DIV 3600000 AS hour").selectExpr(
        "*", f"{running_ms} DIV {_SPAN_LIST_MS} AS no"
    )
    batches = summarize(
        numbered,
        ["recording_id", "hour", "no"],
        f"collect_list(struct({', '.join(span_cols)})) AS spans",
    )
    return batches.select("recording_id", "spans")


def _cut_map_side(span_batches: Lookup, files: DataFrame) -> DataFrame:
    slice_struct = (
        f"named_struct('span', s, 'pcm', {_pcm_slice_expr('s.start_ms', 's.end_ms')})"
    )
    slice_array = (
        f"transform(array(content), file -> transform(spans, s -> {slice_struct}))[0]"
    )
    cuts = with_format(map_side_left_join(files, span_batches)).selectExpr(
        "* EXCEPT (content, data_offset, spans)",
        f"inline_outer(IF(length_ms IS NULL, NULL, {slice_array}))",
    )
    return cuts.filter("span IS NOT NULL OR length_ms IS NULL").selectExpr(
        "span.*", "* EXCEPT (span)"
    )


def _cut_from_pages(spans: DataFrame, files: DataFrame) -> DataFrame:
    """Slice a few skewed recordings by distributing their pages across tasks and joining the spans to them."""
    formats = recording_formats(files).table
    readable_spans = spans.join(
        broadcast(formats.filter("length_ms IS NOT NULL")), "recording_id"
    )
    first_page = f"start_ms DIV {PAGE_MS}"
    last_page = f"greatest({first_page}, least(end_ms - 1, length_ms) DIV {PAGE_MS})"
    spans_by_page = explode_range(readable_spans, first_page, last_page, "page_no")
    pages = page_audio(files.drop("path")).selectExpr(
        "recording_id", "page_no", "pcm AS page"
    )
    # Use a shuffle hash join so the audio is not sorted, or broadcast because its compressed size looks small.
    join_keys = ["recording_id", "page_no"]
    salt_cols = ", ".join(spans.columns)
    joined = salted_join(
        spans_by_page, pages, join_keys, salt_cols, "left", strategy="shuffle_hash"
    )

    page_offset = wav.byte_offset_at(f"page_no * {PAGE_MS}")
    start_offset = f"greatest({wav.byte_offset_at('start_ms')} - {page_offset}, 0)"
    pcm = wav.byte_range(
        "page", start_offset, f"{wav.byte_offset_at('end_ms')} - {page_offset}"
    )
    page_slices = joined.selectExpr("* EXCEPT (page)", f"coalesce({pcm}, X'') AS pcm")
    cuts = summarize(
        page_slices,
        readable_spans.columns,
        "listagg(pcm) WITHIN GROUP (ORDER BY page_no) AS pcm",
    )
    return cuts.unionByName(
        formats.filter("length_ms IS NULL"), allowMissingColumns=True
    )
