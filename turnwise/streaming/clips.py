"""Extract audio clips and chunks from streams of turns and labeled clips."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from turnwise.jobs.clipping import (
    MIN_CLIP_SECONDS,
    TurnClips,
    clippable_turns,
    file_turn_clips,
)
from turnwise.operators.audio import as_wav, find_unusable_recordings, window_audio
from turnwise.operators.frames import summarize
from turnwise.operators.skew import Lookup
from turnwise.session import run_concurrently
from turnwise.settings import CHUNK_LIMITS, ChunkLimits
from turnwise.sources.clips import with_speaker
from turnwise.storage.folders import Location
from turnwise.storage.scratch import materialize
from turnwise.storage.tables import Output
from turnwise.streaming.runner import start_foreach_batch_query, retry_pending, start

# For up to this many recordings per micro-batch, use an IN filter that can be pushed down to the Parquet scan.
MAX_IN_LIST_RECORDINGS = 2000


def follow_turns(
    turns: DataFrame,
    read_recordings: Callable[[], DataFrame],
    output: Location,
    min_seconds: float = MIN_CLIP_SECONDS,
    every: str | None = None,
    loose: bool = True,
) -> StreamingQuery:
    """Run the streaming equivalent of ``split_into_turn_clips``, writing all clip files to ``clips/live``.

    Each micro-batch calls ``read_recordings`` to pick up new recordings and opens only those it references.
    Turns whose recording is missing or unreadable are stored in ``pending``. Once the recording is added or
    modified, they are retried on the next batch or restart.
    """
    out = TurnClips.at(turns.sparkSession, output)
    pending = out.table("pending")
    problems = out.table("problems")

    def process_batch(batch_df: DataFrame) -> None:
        all_recordings = read_recordings()
        versions = all_recordings.select("recording_id", "modified_at")
        if problems.exists() and pending.exists():
            changed_recordings = versions.join(
                problems.read(), ["recording_id", "modified_at"], "left_anti"
            )
            retryable_turns = pending.read().join(
                changed_recordings, "recording_id", "left_semi"
            )
            batch_df = materialize(
                batch_df.unionByName(retryable_turns).distinct(), "turns"
            )
        recordings = _filter_referenced_recordings(all_recordings, batch_df)
        clips = materialize(
            file_turn_clips(batch_df, recordings, out, "live", loose), "clips"
        )
        unusable = find_unusable_recordings(
            recordings, clips.filter("turn_id IS NULL"), batch_df
        )
        run_concurrently(
            out.spark,
            lambda: out.table("index").upsert(
                clips.filter("turn_id IS NOT NULL"), ["turn_id"]
            ),
            lambda: problems.upsert(
                unusable.join(versions, "recording_id", "left"),
                ["recording_id"],
                scope=batch_df,
            ),
        )
        pending.upsert(
            batch_df.join(clips, "turn_id", "left_anti"), ["turn_id"], scope=batch_df
        )

    eligible_turns = clippable_turns(turns, min_seconds)
    retry_pending(eligible_turns, process_batch, out)
    return start_foreach_batch_query(
        eligible_turns, process_batch, out, every, cached=True
    )


def folder_totals(spark: SparkSession, output: Location) -> DataFrame:
    """Return the clip count and total duration per recording and speaker folder."""
    index = TurnClips.at(spark, output).index()
    return summarize(
        index,
        ["recording_id", "folder"],
        "count(*) AS n_clips",
        "sum(end_ms - start_ms) AS total_ms",
    )


def follow_clips(
    clips: DataFrame,
    output: Location,
    limits: ChunkLimits = CHUNK_LIMITS,
    every: str | None = None,
) -> StreamingQuery:
    """Split incoming clips into audio chunks and append them to ``chunks``. Requires no state or shuffle.

    An unreadable clip produces one row without audio in the ``status=unreadable`` partition.
    """
    out = Output.at(clips.sparkSession, output)
    windows = window_audio(clips.select("path", "content"), limits, keep_empty=True)
    chunks = with_speaker(
        as_wav(windows.filter("chunk_no IS NOT NULL OR length_ms IS NULL"))
    ).selectExpr(
        "* EXCEPT (chunk_no, length_ms, folder)",
        "int(chunk_no) AS chunk_no",
        "IF(length_ms IS NULL, 'unreadable', 'ok') AS status",
    )
    writer = (
        chunks.writeStream.format("parquet")
        .partitionBy("status")
        .option("path", (out.folder / "chunks").uri)
    )
    out.folder.write_json("schema.json", chunks.schema.toDDL())
    return start(writer, out, every)


def streamed_chunks(
    spark: SparkSession, output: Location, status: str = "ok"
) -> DataFrame:
    """Return the chunks written by ``follow_clips``, or the unreadable clips if ``status`` is 'unreadable'."""
    folder = Output.at(spark, output).folder
    chunks = spark.read.schema(folder.read_json("schema.json")).parquet(
        (folder / "chunks").uri
    )
    return chunks.filter(col("status") == status).drop("status")


def _filter_referenced_recordings(recordings: DataFrame, turns: DataFrame) -> DataFrame:
    referenced_ids_df = turns.select("recording_id").distinct()
    ids = [
        str(row.recording_id)
        for row in referenced_ids_df.take(MAX_IN_LIST_RECORDINGS + 1)
    ]
    if len(ids) > MAX_IN_LIST_RECORDINGS:
        return Lookup.of(referenced_ids_df, "recording_id").narrow(recordings)
    return recordings.filter(f"recording_id IN ({', '.join(ids) or 'NULL'})")
